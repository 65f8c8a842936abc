"""Compute name expiry times and status (registered, in grace or released) at a given time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.times import (
    MICROS_PER_DAY,
    expiry_status,
    is_unreleased,
    utc_date,
)
from nameloom.operators.labels import hash_wordlist
from nameloom.operators.registrations import registered_names, term_events
from nameloom.protocol import GRACE_DAYS


def expiries(events: DataFrame) -> DataFrame:
    """Return the maximum expiry ever recorded for each label hash, as ``expires_at``."""
    return (
        term_events(events)
        .groupBy("labelhash")
        .agg(F.max("end_time").alias("expires_at"))
    )


def active_names(
    events: DataFrame, dictionary: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the registrations that are unexpired or within their grace period at ``as_of``."""
    return (
        registered_names(term_events(events), dictionary)
        .where(is_unreleased("expires_at", as_of))
        .selectExpr(
            "labelhash", "concat(nullif(label, ''), '.eth') AS name", "expires_at"
        )
    )


def word_availability(
    wordlist: DataFrame, name_expiries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each distinct word in the list with the expiry and status of the corresponding name."""
    return (
        hash_wordlist(wordlist)
        .join(name_expiries, "labelhash", "left")
        .selectExpr("label AS word", "labelhash", "expires_at")
        .withColumn("status", expiry_status("expires_at", as_of))
    )


def status_by_month(
    events: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count the names that were registered, in grace and released at the start of each month, as known at that time.

    To avoid a cross join of names and months, each name emits +1 in the month it enters a state and -1
    in the month it leaves. A running sum over the months then gives the counts.
    """
    start_date = f"DATE '{first_month.replace(day=1)}'"
    num_months = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )

    def ceil_month_index(time_col: str, offset_days: int = 0) -> Column:
        """Return the index of the first month that starts at or after ``time_col`` plus ``offset_days``."""
        day = utc_date(
            f"timestamp_micros(unix_micros({time_col}) + {offset_days * MICROS_PER_DAY} - 1)"
        )
        return (
            12 * (F.year(day) - first_month.year) + F.month(day) - first_month.month + 1
        )

    # This aggregation leaves at most one row per name and month, which bounds the window partitions below.
    monthly_expiries = (
        term_events(events)
        .withColumn("since", F.greatest(ceil_month_index("block_timestamp"), F.lit(0)))
        .where(f"end_time IS NOT NULL AND since < {num_months}")
        .groupBy("labelhash", "since")
        .agg(F.max("end_time").alias("end_time"))
    )
    name_window = Window.partitionBy("labelhash").orderBy("since")
    intervals = monthly_expiries.select(
        "since",
        F.lead("since", default=num_months).over(name_window).alias("until"),
        F.max("end_time").over(name_window).alias("expiry"),
    )
    end_month_by_state = {
        "known": F.col("until"),
        "unexpired": F.least("until", ceil_month_index("expiry")),
        "unreleased": F.least("until", ceil_month_index("expiry", GRACE_DAYS)),
    }
    deltas = (
        intervals.withColumns(end_month_by_state)
        .unpivot("since", list(end_month_by_state), "state", "left_in")
        .where("since < left_in")
        .selectExpr("state", "stack(2, since, 1, left_in, -1) AS (month_no, change)")
        .where(f"month_no < {num_months}")
    )
    calendar = events.sparkSession.range(num_months, numPartitions=1).selectExpr(
        "int(id) AS month_no"
    )
    cumulative_window = Window.orderBy("month_no")
    return (
        deltas.unionByName(calendar, allowMissingColumns=True)
        .groupBy("month_no")
        .agg(
            *(
                F.expr(f"sum(if(state = '{state}', change, 0)) AS {state}")
                for state in end_month_by_state
            )
        )
        .withColumns(
            {
                state: F.sum(state).over(cumulative_window)
                for state in end_month_by_state
            }
        )
        .selectExpr(
            f"add_months({start_date}, month_no) AS month",
            "unexpired AS registered",
            "unreleased - unexpired AS in_grace",
            "known - unreleased AS released",
        )
    )
