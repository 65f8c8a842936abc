"""Exact aggregates over many overlapping time intervals, without a range join between intervals and points.

The building block is a reverse cumulative aggregate, covering everything from a timestamp onwards. It is computed
within time buckets and carried over between them, so a window partition holds one row per distinct timestamp in
a bucket, or one row per bucket, regardless of how many rows a key has.

To bound an aggregate at an interval's end, each key's timeline is split at its interval ends into *tiers*, numbered
from 1 in reverse time order. Tiers are grouped into the cells of a binary indexed tree (Fenwick, 1994): cell c
covers lowbit(c) tiers starting at c. The tiers before any end decompose into a few whole cells, and each point
belongs to a few cells, so the row count is O((points + intervals) * log(ends)). Aggregates are never subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.times import MICROS_PER_DAY, period_number
from nameloom.operators.joins import salted_join
from nameloom.sources.scratch import materialize

# Maps each column name to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
Aggregations = Mapping[str, Callable[[str], Column]]

_BUCKET_MICROS = 30 * MICROS_PER_DAY


def merge_aggregates(aggs: Aggregations) -> list[Column]:
    """Build the expressions that merge partial aggregates, keeping the column names."""
    return [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]


def aggregate_since(
    df: DataFrame,
    start_col: str,
    points: DataFrame,
    keys: Sequence[str],
    aggs: Aggregations,
) -> DataFrame:
    """Add to each row the aggregates of the ``points`` with matching ``keys`` and ``time >= start_col``.

    Aggregates are null if no point matches. Null keys and timestamps never match. ``df`` is read several times.
    """
    query_times = df.select(
        *keys, F.col(start_col).alias("time"), F.lit(True).alias("_asked")
    )
    timeline = points.select(*keys, "time", *aggs).unionByName(
        query_times, allowMissingColumns=True
    )
    per_timestamp = timeline.groupBy(*keys, "time").agg(
        *merge_aggregates({**aggs, "_asked": F.max})
    )
    cumulative_df = (
        _cumulative_aggregates(per_timestamp, keys, aggs)
        .where("_asked")
        .select(*keys, F.col("time").alias(start_col), *aggs)
    )
    return salted_join(df, cumulative_df, *keys, start_col, spread_by=df.columns)


def aggregate_within_intervals(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    aggs: Aggregations,
    distinct_col: str,
    count_col: str,
) -> DataFrame:
    """Add to each interval the aggregates of its points, and their distinct count of ``distinct_col`` as ``count_col``.

    An interval contains the points with the same ``key`` and ``valid_from <= time < valid_to``; a null ``valid_to``
    is open-ended. Empty intervals get null aggregates and a count of 0. Null keys, timestamps and starts never
    match, and null values are not counted. Both inputs should be materialized, as they are read several times,
    and ``intervals`` must not contain duplicate rows.
    """
    tiers = _assign_tiers(intervals, points, key)

    def with_tier(
        df: DataFrame, time_col: str, tier_col: str, counted: DataFrame
    ) -> DataFrame:
        return salted_join(
            df,
            tiers.toDF(key, time_col, tier_col),
            key,
            time_col,
            spread_by=df.columns,
            counted=counted,
        )

    tiered_points = materialize(
        with_tier(points, "time", "_tier", points).where("_tier IS NOT NULL")
    )
    entries = tiered_points.select(key, "time", "_tier", *aggs).unionByName(
        _distinct_count_deltas(tiered_points, key, distinct_col, count_col),
        allowMissingColumns=True,
    )
    point_cells = entries.withColumn(
        "_cell", F.explode(_cells("_tier", "cell <= _tier"))
    )

    tiered_intervals = with_tier(
        with_tier(intervals, "valid_from", "_top", intervals),
        "valid_to",
        "_tier",
        intervals,
    )
    covering_cells = F.explode_outer(_cells("_top", "cell > _tier AND cell <= _top"))
    interval_cells = materialize(
        tiered_intervals.fillna({"_tier": 0}).select(
            *intervals.columns, covering_cells.alias("_cell")
        )
    )
    aggs = {**aggs, count_col: F.sum}
    partial_aggs = aggregate_since(
        interval_cells, "valid_from", point_cells, [key, "_cell"], aggs
    )
    return (
        partial_aggs.groupBy(*intervals.columns)
        .agg(*merge_aggregates(aggs))
        .fillna({count_col: 0})
    )


def _assign_tiers(intervals: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Materialize the tier of each key and timestamp: one plus the number of distinct interval ends after it."""
    boundaries = intervals.select(
        key, F.expr("stack(2, valid_from, 0, valid_to, 1) AS (time, _ends)")
    )
    timestamps = (
        boundaries.union(points.select(key, "time", F.lit(0)))
        .groupBy(key, "time")
        .agg(*merge_aggregates({"_ends": F.max}))
    )
    later_end_counts = _cumulative_aggregates(
        timestamps, [key], {"_ends": F.sum}, inclusive=False
    )
    return materialize(
        later_end_counts.select(key, "time", F.expr("coalesce(_ends, 0) + 1 AS _tier"))
    )


def _distinct_count_deltas(
    tiered_points: DataFrame, key: str, distinct_col: str, count_col: str
) -> DataFrame:
    """Return +1/-1 deltas that sum to the distinct count over any interval.

    Each value emits +1 at its last point in each tier, and -1 with the same timestamp in the next tier that it
    occurs in. Within an interval these cancel out for all but the value's last occurrence.
    """
    last_per_tier = (
        tiered_points.where(F.isnotnull(distinct_col))
        .groupBy(key, distinct_col, "_tier")
        .agg(F.max("time").alias("time"))
    )
    with_next_tier = _cumulative_aggregates(
        last_per_tier.withColumn("_next", F.col("_tier")),
        [key, distinct_col],
        {"_next": F.max},
        inclusive=False,
    )
    return with_next_tier.select(
        key, "time", F.expr("stack(2, _tier, 1L, _next, -1L)").alias("_tier", count_col)
    )


def _cells(max_tier_col: str, condition: str) -> Column:
    """Return the Fenwick cells that contain ``_tier`` or directly follow one that does, filtered by ``condition``."""
    levels_sql = f"sequence(0, length(bin({max_tier_col})) - 1)"
    cells_sql = f"transform({levels_sql}, level -> shiftleft(shiftright(_tier, level) | 1, level))"
    return F.expr(f"filter({cells_sql}, cell -> {condition})")


def _cumulative_aggregates(
    df: DataFrame, keys: Sequence[str], aggs: Aggregations, inclusive: bool = True
) -> DataFrame:
    """Replace each ``aggs`` column with its cumulative aggregate per key from the row's ``time`` onwards.

    Rows must be unique by ``keys`` and ``time``. The current row is included only if ``inclusive`` is set.
    """
    df = df.dropna(subset=[*keys, "time"])
    df = materialize(df.withColumn("_slot", period_number("time", _BUCKET_MICROS)))
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = df.groupBy(*keys, "_slot").agg(*merge_aggregates(aggs))
    carryover_df = carryover_df.withColumns(
        {name: agg_fn(name).over(later_buckets) for name, agg_fn in aggs.items()}
    )
    # Each bucket's carry-over row has a null time, so it sorts first.
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(
        F.desc_nulls_first("time")
    )
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(cumulative_window)
                for name, agg_fn in aggs.items()
            }
        )
        .where("time IS NOT NULL")
        .drop("_slot")
    )
