"""Helpers for materializing intermediate results.

Results that scale with the input are written to the cluster's shared checkpoint directory, where they survive
executor loss. Only small results with an enforced row limit are collected to the driver.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

MAX_LOCAL_ROWS = 10_000


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nameloom-")
        spark_context.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/nameloom-{spark_context.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage like ``checkpoint()``. Parquet also gives each consumer pruning and
    predicate pushdown, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_LOCAL_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Snapshot a small report so that later writes to its source tables do not affect it."""
    arrow_table = report_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_LOCAL_ROWS:
        raise ValueError(f"expected a report of at most {MAX_LOCAL_ROWS} rows")
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)
