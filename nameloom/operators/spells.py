"""Sessionize each name's history into spells: a registration or migration plus its subsequent renewals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import is_unreleased, utc_month, whole_days_between
from nameloom.operators.ordering import EVENT_ORDER
from nameloom.operators.sequences import CrossChunkAggregate, ChunkedEvents


def split_into_spells(entries: DataFrame, *opening_cols: str) -> DataFrame:
    """Aggregate each name's ``ledger_entries`` into spells: an opening event and the renewals before the next one.

    Renewals before the first opening event are ignored. ``opening_cols`` are extra columns to take from the
    opening event.
    """
    is_opening = "event != 'renewed'"
    projected = entries.select(
        *dict.fromkeys(
            ["labelhash", *EVENT_ORDER, "event", "end_time", "cost", *opening_cols]
        )
    )
    chunks = ChunkedEvents(projected, "labelhash")
    openings_in_chunk = F.count_if(F.expr(is_opening)).over(chunks.window)
    return (
        chunks.with_carries(
            chunks.rows, opened_before=CrossChunkAggregate(F.sum, f"int({is_opening})")
        )
        .withColumn(
            "spell_no", openings_in_chunk + F.expr("coalesce(opened_before, 0)")
        )
        .where("spell_no > 0")
        .groupBy("labelhash", "spell_no")
        .agg(
            F.expr(f"max(event) FILTER (WHERE {is_opening}) AS opened_by"),
            F.expr("min(block_timestamp) AS started_at"),
            F.expr(f"max(end_time) FILTER (WHERE {is_opening}) AS first_end_time"),
            F.expr("max(end_time) AS last_end_time"),
            F.expr("count(*) - 1 AS renewals"),
            F.expr("coalesce(sum(cost), 0) AS total_cost"),
            *(
                F.expr(f"max({column}) FILTER (WHERE {is_opening}) AS {column}")
                for column in opening_cols
            ),
        )
    )


def reregistrations(spells: DataFrame) -> DataFrame:
    """Return the registrations that follow an earlier spell of the same name, with that spell's buyer and end time.

    ``spells`` must include the opening event's ``name``, ``owner`` and ``cost``. Consecutive spells are matched
    with a self-join on ``spell_no``, which avoids a skewed window for names with many spells.
    """
    previous_spells = spells.selectExpr(
        "labelhash",
        "spell_no + 1 AS spell_no",
        "owner AS previous_buyer",
        "last_end_time AS previous_end_time",
    )
    return (
        spells.where("opened_by = 'registered'")
        .selectExpr(
            "labelhash",
            "spell_no",
            "name AS label",
            "started_at",
            "owner AS buyer",
            "cost",
        )
        .join(previous_spells, ["labelhash", "spell_no"])
        .withColumn(
            "days_after_expiry", whole_days_between("previous_end_time", "started_at")
        )
    )


def renewal_cohorts(spells: DataFrame, as_of: datetime) -> DataFrame:
    """Compute spell counts and the renewal rate per cohort month and opening event type.

    The rate covers only ``due`` spells, whose first term and grace period have ended by ``as_of``.
    """
    return (
        spells.withColumn("is_due", ~is_unreleased("first_end_time", as_of))
        .groupBy(utc_month("started_at").alias("cohort_month"), "opened_by")
        .agg(
            F.expr("count(*) AS spells"),
            F.expr("count_if(is_due) AS due"),
            F.expr("count_if(is_due AND renewals > 0) AS renewed"),
        )
        .withColumn("renewal_rate", F.try_divide("renewed", "due"))
    )
