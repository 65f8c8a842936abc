"""Time arithmetic in UTC with 24-hour days, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from nameloom.protocol import GRACE_DAYS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_END_OF_YEAR_9999 = 253_402_300_799


def period_number(timestamp: str, period_micros: int) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY))


def utc_month(timestamp: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def whole_days_between(start: str, end: str) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div {MICROS_PER_DAY}")


def expiry_time(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, or null if beyond the year 9999."""
    return F.expr(
        f"timestamp_seconds(if({epoch_seconds} <= {_END_OF_YEAR_9999}, {epoch_seconds}, NULL))"
    )


def is_unreleased(expires_at: str, as_of: datetime) -> Column:
    """Check whether a name is still registered or in its grace period at ``as_of``. Null if the expiry is null."""
    return F.col(expires_at) > F.lit(as_of - timedelta(days=GRACE_DAYS))


def expiry_status(expires_at: str, as_of: datetime) -> Column:
    """Classify a name as ``registered``, ``in_grace`` or ``released``, or ``unregistered`` if the expiry is null."""
    return (
        F.when(F.isnull(expires_at), "unregistered")
        .when(F.col(expires_at) > F.lit(as_of), "registered")
        .when(is_unreleased(expires_at, as_of), "in_grace")
        .otherwise("released")
    )
