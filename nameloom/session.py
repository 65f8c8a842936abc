"""SparkSession setup for the CLI, and partition count helpers. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to split hot keys and check sizes before broadcasting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, and rows with the same key compress well, so lower the threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The data is mostly hex strings, which zstd compresses by half and the default codec cannot compress.
    "spark.sql.parquet.compression.codec": "zstd",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``conf`` overriding ``DEFAULT_SPARK_CONF``. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("nameloom").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_partition_count(spark: SparkSession, estimated_tasks: int) -> int:
    """Choose a partition count for operations that adaptive query execution cannot tune.

    Uses the larger of ``estimated_tasks`` and the default parallelism, capped at the shuffle partition count.
    """
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, estimated_tasks),
    )
