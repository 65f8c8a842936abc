"""Event ordering, deduplication, and selection of the first or last event per key.

Selection uses aggregates rather than window functions. Partial aggregation runs before the shuffle, so even
a skewed key holding a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.operators.joins import bloom_prefilter

LOG_KEY = ("transaction_hash", "log_index")
EVENT_ORDER = ("block_timestamp", "log_index", "transaction_hash")

# Writes a DataFrame to storage and reads it back, like ``Dataset.stage``.
Materializer = Callable[[DataFrame], DataFrame]


def last_event(*value_cols: str, where: str = "true") -> Column:
    """Aggregate to a struct of the ordering columns and ``value_cols`` of the last event matching ``where``.

    The resulting structs also sort in event order. Ties are broken by ``value_cols``, with nulls lowest.
    """
    return F.expr(f"max({event_struct_sql(*value_cols)}) FILTER (WHERE {where})")


def first_event(*value_cols: str, where: str = "true") -> Column:
    """Aggregate like ``last_event``, but select the first matching event."""
    return F.expr(f"min({event_struct_sql(*value_cols)}) FILTER (WHERE {where})")


def event_struct_sql(*value_cols: str) -> str:
    """Build the SQL for a struct of the ordering columns followed by ``value_cols``."""
    return f"struct({', '.join([*EVENT_ORDER, *value_cols])})"


def get_latest_events(
    events: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    stage: Materializer | None = None,
) -> DataFrame:
    """Return the latest event per key, with ``key_cols``, the ordering columns and ``value_cols``."""
    return last_event_per_key(events, key_cols, value_cols, stage).select(
        *key_cols, "last.*"
    )


def last_event_per_key(
    events: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    stage: Materializer | None = None,
) -> DataFrame:
    """Return one row per key, with ``key_cols`` and the ``last_event`` struct as ``last``.

    If ``events`` is materialized, pass ``stage`` so that rows with a unique key can skip the shuffle.
    """
    if stage is None:
        return events.groupBy(*key_cols).agg(last_event(*value_cols).alias("last"))
    possible_duplicates, unique_rows = split_groups(events, key_cols, stage)
    return last_event_per_key(possible_duplicates, key_cols, value_cols).union(
        unique_rows.select(*key_cols, F.expr(event_struct_sql(*value_cols)))
    )


def deduplicate_logs(events: DataFrame, *value_cols: str | Column) -> DataFrame:
    """Return the log key and ``value_cols`` once per log. Duplicates are identical, so a hash aggregate suffices.

    If ``flag_possible_duplicates`` was applied to ``events``, only the flagged rows are shuffled.
    """
    if "may_repeat" not in events.columns:
        return events.select(*LOG_KEY, *value_cols).distinct()
    unique_rows, possible_duplicates = (
        events.where(condition).select(*LOG_KEY, *value_cols)
        for condition in ("NOT may_repeat", "may_repeat")
    )
    return unique_rows.union(possible_duplicates.distinct())


def flag_possible_duplicates(events: DataFrame, stage: Materializer) -> DataFrame:
    """Add ``may_repeat`` to materialized events: true for every duplicate log key, plus a few false positives.

    Only a 64-bit hash of each key is shuffled. ``stage`` materializes the hashes that occur more than once.
    """
    possible_duplicates, unique_rows = split_groups(events, LOG_KEY, stage)
    return possible_duplicates.withColumn("may_repeat", F.lit(True)).union(
        unique_rows.withColumn("may_repeat", F.lit(False))
    )


def split_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    stage: Materializer,
    having: str = "count(*) > 1",
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into the groups matching the aggregate predicate ``having`` and the rest.

    The first result may include a few false positives, but a group is never split across both. Only a 64-bit
    hash of ``key_cols`` is shuffled and collisions merge groups, so ``having`` must remain true when a group
    gains rows. ``stage`` materializes the matching hashes.
    """
    hashed = df.withColumn("_group_hash", F.xxhash64(*key_cols))
    matching_hashes = stage(
        hashed.groupBy("_group_hash")
        .agg(F.expr(having).alias("met"))
        .where("met")
        .drop("met")
    )
    return tuple(
        bloom_prefilter(hashed, matching_hashes, "_group_hash", how).drop("_group_hash")
        for how in ("semi", "anti")
    )


def provenance_exprs(struct_col: str = "", prefix: str = "last_updated") -> list[str]:
    """Build select expressions for the timestamp, block and transaction of the row, or of ``struct_col`` if given."""
    qualifier = f"{struct_col}." if struct_col else ""
    return [
        f"{qualifier}block_timestamp AS {prefix}_timestamp",
        f"{qualifier}block_number AS {prefix}_block",
        f"{qualifier}transaction_hash AS {prefix}_tx",
    ]
