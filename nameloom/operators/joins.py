"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.times import utc_date
from nameloom.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20
_MAX_BLOOM_FILTER_WORDS = 1 << 22
# A hot key's salt buckets are hash-partitioned, so several can land in one task. Smaller buckets even out the load.
_SPLITS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup ``table`` with one row per key.

    There is no broadcast hint: AQE broadcasts the table if it turns out small, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle, which is
    not the case for a table that was just grouped by ``keys``. Adding the key hash to the join keys forces
    a dedicated shuffle, and lets the sort compare numbers instead of long strings.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = table.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    spread_by: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner join that salts the hot keys of ``df``, regardless of the session's skew settings.

    Key frequencies are computed from ``df``, or from ``counted``, a DataFrame with the same keys that is cheaper
    to read. Rows with a hot key, including null, are salted by a hash of their ``spread_by`` columns, and the
    matching ``table`` rows are replicated for each salt value.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    # Only the top ``num_partitions`` keys can fill a partition. The limit also bounds the broadcast size.
    key_counts = (counted or df).groupBy(key_hash.alias("_key_hash")).count()
    key_counts = key_counts.orderBy(F.desc("count"), "_key_hash").limit(num_partitions)
    total_splits = _SPLITS_PER_PARTITION * num_partitions
    splits_per_key = key_counts.selectExpr(
        "_key_hash", f"ceil({total_splits} * count / sum(count) OVER ()) AS _pieces"
    )
    num_splits = F.coalesce("_pieces", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_splits = side_df.withColumn("_key_hash", key_hash).join(
            F.broadcast(splits_per_key), "_key_hash", "left"
        )
        return with_splits.withColumn("_salt", salt).drop("_pieces")

    left = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_splits))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_splits - 1)))
    return left.join(right, ["_key_hash", "_salt", *keys], how).drop(
        "_key_hash", "_salt"
    )


def size_aware_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    spread_by: Sequence[str] = (),
    row_bytes: Column | int = 64,
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a wide ``df`` to a materialized ``table``, avoiding a shuffle if the table is small enough to broadcast.

    The table is broadcast if its ``row_bytes`` sum to at most ``MAX_BROADCAST_BYTES`` and broadcasts are
    enabled. Otherwise this falls back to ``salted_join``, or to ``lookup_join`` if ``spread_by`` is empty.
    """
    if fits_broadcast(table, row_bytes):
        return df.join(F.broadcast(table), list(keys), how)
    if spread_by:
        return salted_join(
            df, table, *keys, spread_by=spread_by, how=how, counted=counted
        )
    return lookup_join(df, table, *keys, how=how)


def fits_broadcast(table: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether broadcasts are enabled and the table's ``row_bytes`` sum to at most ``MAX_BROADCAST_BYTES``."""
    broadcast_enabled = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        broadcast_enabled
        and (table.select(F.sum(F.lit(row_bytes))).first()[0] or 0)
        <= MAX_BROADCAST_BYTES
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in the materialized ``keys_df``, plus false positives, without shuffling ``df``.

    Uses a Bloom filter of 64-bit words, with four keys per word and five bits per key. The number of words is
    capped, so a very large key set only raises the false positive rate. ``how="anti"`` returns the complement.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(
        F.shiftright(key_hash, 30),
        F.lit(min(keys_df.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)),
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))"
            for shift in range(0, 30, 6)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word"))
        & (bitmask.bitwiseAND(F.col("_bits")) == bitmask),
        how,
    )


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    time_col: str,
    value_col: str,
    *tie_break_cols: str,
    timed: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` from the latest ``series`` point at or before each row's ``time_col``, with no lookback limit.

    Among points with the same timestamp, the greatest by ``tie_break_cols`` is used. Points with a null value
    are ignored, and rows before the first point get null.

    No window runs over ``df`` itself. Its distinct timestamps are unioned with the series, forward-filled within
    each day, coalesced with the last value from earlier days, and joined back. Pass ``timed`` to read the
    timestamps from a DataFrame that has the same ones and is cheaper to read.
    """
    points = series.where(F.isnotnull(value_col)).select(
        time_col, F.struct(*tie_break_cols, value_col).alias("point")
    )
    timeline = (
        (timed or df)
        .select(time_col)
        .unionByName(points, allowMissingColumns=True)
        .groupBy(time_col)
        .agg(F.max("point")[value_col].alias("own"))
        .withColumn("day", utc_date(time_col))
    )
    # One row per calendar day, which bounds both this unpartitioned window and the broadcast.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening_values = (
        timeline.groupBy("day")
        .agg(F.expr(f"max_by(own, {time_col}) FILTER (WHERE own IS NOT NULL) AS close"))
        .select(
            "day",
            F.last("close", ignorenulls=True).over(prior_days_window).alias("opening"),
        )
    )
    intraday_window = (
        Window.partitionBy("day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_values = (
        timeline.withColumn(
            "today", F.last("own", ignorenulls=True).over(intraday_window)
        )
        .join(F.broadcast(opening_values), "day", "left")
        .select(time_col, F.coalesce("today", "opening").alias(value_col))
    )
    return lookup_join(df, filled_values, time_col)
