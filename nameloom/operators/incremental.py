"""Incremental load helpers: high-water marks, checkpoints and snapshot change detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom.functions.sqltext import any_of, literal
from nameloom.operators.extract import tracked_logs
from nameloom.operators.joins import lookup_join
from nameloom.operators.ordering import LOG_KEY
from nameloom.sources.catalog import Contract
from nameloom.sources.scratch import collect_bounded, materialize

# Maps each contract family to [timestamp in epoch microseconds, block number].
HighWaterMarks = Mapping[str, Sequence[int]]


def high_water_marks(
    logs: DataFrame, earlier: HighWaterMarks | None = None
) -> HighWaterMarks:
    """Return the maximum timestamp and block number per family across tracked logs and the ``earlier`` marks."""
    max_per_family = logs.groupBy("family").agg(
        F.unix_micros(F.max("block_timestamp")), F.max("block_number")
    )
    marks = dict(earlier or {})
    for family, *mark in collect_bounded(max_per_family, "contract families"):
        marks[family] = list(map(max, mark, marks.get(family, mark)))
    return marks


def filter_logs_after_marks(
    logs: DataFrame, contracts: Sequence[Contract] | DataFrame, marks: HighWaterMarks
) -> DataFrame:
    """Return the tracked logs past their family's high-water mark in both timestamp and block number.

    The marks are pushed down to the scan as literals, so old row groups are skipped. The source must
    deliver complete blocks; late-arriving logs below a mark are handled by ``find_missing_rows``.
    """
    conditions = {
        family: f"block_timestamp > timestamp_micros({micros}) AND block_number > {block}"
        for family, (micros, block) in marks.items()
    }
    return tracked_logs(logs, contracts, conditions)


def filter_events_after_marks(events: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the events newer than the latest stored event of the same kind."""
    marks = existing_df.groupBy("kind").agg(F.unix_micros(F.max("block_timestamp")))
    for kind, micros in collect_bounded(marks, "kinds of event"):
        events = events.where(
            f"block_timestamp > timestamp_micros({micros}) OR kind != {literal(kind)}"
        )
    return events


def exclude_stored_logs(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop the logs that are already stored. ``batch`` is read twice, so it should be file-backed or cached.

    Duplicates share a block number, so only the stored blocks in the batch's range are read. Ranges are computed
    per quarter, so that one late-arriving log does not force a scan of all later history. A batch that contains
    only new blocks is not shuffled.
    """
    by_quarter = batch.groupBy(F.date_trunc("quarter", "block_timestamp"))
    block_ranges = collect_bounded(
        by_quarter.agg(F.min("block_number"), F.max("block_number")), "quarters"
    )
    overlap_df = existing_df.where(
        any_of(
            f"block_number >= {first} AND block_number <= {last}"
            for _, first, last in block_ranges
        )
    )
    if overlap_df.isEmpty():
        return batch
    return lookup_join(
        batch, overlap_df.select(*LOG_KEY), *LOG_KEY, how="left_anti"
    ).select(*batch.columns)


def find_missing_rows(source_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the deduplicated logs or events that are missing from ``existing_df``, regardless of age.

    The anti join shuffles only keys. The missing keys are materialized so that Spark has accurate size statistics.
    """
    source_keys, existing_keys = (
        df.select(*LOG_KEY).distinct() for df in (source_df, existing_df)
    )
    missing_keys = materialize(
        source_keys.join(existing_keys, list(LOG_KEY), "left_anti")
    )
    return source_df.join(missing_keys, list(LOG_KEY), "left_semi").dropDuplicates(
        list(LOG_KEY)
    )


def initial_checkpoint(spark: SparkSession) -> DataFrame:
    """Build the checkpoint row used before the first run."""
    counter_cols = (
        "last_processed_block",
        "blocks_processed",
        "events_processed",
        "events_total",
    )
    counters_sql = ", ".join(f"0L AS {counter}" for counter in counter_cols)
    return spark.sql(
        f"SELECT 'initialized' AS status, {counters_sql}, current_timestamp() AS last_updated"
    )


def progress(resolver_logs: DataFrame, previous: DataFrame) -> DataFrame:
    """Build the checkpoint row for a completed run from all stored resolver logs and the previous checkpoint."""
    previous_total = previous.agg(F.expr("coalesce(max(events_total), 0)")).scalar()
    totals = resolver_logs.selectExpr(
        "'completed' AS status",
        "max(block_number) AS last_processed_block",
        "count(DISTINCT block_number) AS blocks_processed",
        "count(*) AS events_total",
    )
    return totals.withColumns(
        {
            "events_processed": F.col("events_total") - previous_total,
            "last_updated": F.current_timestamp(),
        }
    )


def compute_block_lag(
    logs: DataFrame, checkpoint: DataFrame, as_of: datetime, lookback_days: int = 2
) -> DataFrame:
    """Return one row with the head block in the lookback window, the last processed block and the lag in blocks."""
    recent_logs = logs.where(
        F.col("block_timestamp") > F.lit(as_of - timedelta(days=lookback_days))
    )
    return (
        recent_logs.select("block_number")
        .unionByName(
            checkpoint.select("last_processed_block"), allowMissingColumns=True
        )
        .selectExpr(
            "max(block_number) AS head_block",
            "coalesce(max(last_processed_block), 0) AS last_processed_block",
        )
        .withColumn(
            "new_blocks", F.expr("greatest(head_block - last_processed_block, 0)")
        )
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return each added, removed or changed key with its ``change_type``, ``old`` values struct and new values."""
    value_cols_sql = ", ".join(column for column in new_df.columns if column != key)
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_df.selectExpr(key, f"struct({value_cols_sql}) AS old")
        .join(new_df.selectExpr(key, f"struct({value_cols_sql}) AS new"), key, "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(key, f"{change_type} AS change_type", "old", "new.*")
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes from ``diff_snapshots`` to a snapshot. Idempotent."""
    unchanged_df = snapshot.join(changes, key, "left_anti")
    return unchanged_df.unionByName(
        changes.where("change_type != 'removed'").select(*snapshot.columns)
    )
