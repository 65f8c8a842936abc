"""Backfill the streaming jobs' tables by replaying historical logs.

Each function streams the full log table in several micro-batches, stops once it is consumed and returns the
resulting table. Calling it again with the same ``target`` processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults
from nameloom.operators.ordering import LOG_KEY, provenance_exprs
from nameloom.protocol import ZERO_ADDRESS
from nameloom.sources.chain import SCHEMAS, ChainSource
from nameloom.sources.dataset import RUN_COLUMN, Dataset
from nameloom.streaming import jobs
from nameloom.streaming.feed import Feed


def stream_ingest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and decode all tracked logs with a resumable streaming query."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.ingest(feed).awaitTermination()
    return feed.dataset.read(jobs.INGESTED_LOGS).select(
        *LOG_KEY,
        "block_timestamp",
        "address",
        "family",
        "kind",
        "fields.node",
        "fields.labelhash",
        "fields.owner",
    )


def stream_dedupe(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the log stream, writing each tracked log exactly once."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.dedupe(feed).awaitTermination()
    unique_logs = feed.dataset.read(jobs.UNIQUE_LOGS)
    return unique_logs.select(
        *LOG_KEY,
        "family",
        "block_number",
        "block_timestamp",
        "address",
        "data",
        "topics",
    )


def stream_latest_addresses(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each node's current address from the log stream."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.latest_addresses(feed).awaitTermination()
    return feed.dataset.read(jobs.LATEST_ADDRESSES).selectExpr(
        "address", "node", "latest.addr", *provenance_exprs("latest")
    )


def stream_registry_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each node's owner and resolver from micro-batches of registry events."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.live_registry(feed).awaitTermination()
    return feed.dataset.read(jobs.LIVE_REGISTRY).selectExpr(
        "node",
        f"coalesce(ownership.owner, '{ZERO_ADDRESS}') AS owner",
        "ownership.block_timestamp AS owner_updated_at",
        f"coalesce(delegation.resolver, '{ZERO_ADDRESS}') AS resolver",
        "delegation.block_timestamp AS resolver_updated_at",
    )


def stream_daily_activity(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count events per day and kind from the log stream, for monitoring."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.daily_activity(feed).awaitTermination()
    return feed.dataset.read(jobs.DAILY_ACTIVITY)


def stream_priced_registrations(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    price_pool: str = defaults.PRICE_POOL,
) -> DataFrame:
    """Enrich streamed registrations and renewals with their cost in USD."""
    feed = _create_replay_feed(spark, source_dir, target)
    jobs.priced_registrations(feed, price_pool).awaitTermination()
    return feed.dataset.read(jobs.PRICED_REGISTRATIONS).drop("block_number", RUN_COLUMN)


def _create_replay_feed(
    spark: SparkSession, source_dir: str, target: str | None = None, batches: int = 3
) -> Feed:
    """Create a feed that replays unprocessed logs in about ``batches`` micro-batches, even from a single file.

    A staging query reads each file of the log table exactly once and writes its tracked logs to a staging
    directory, hash-partitioned by block number. The job's own query then reads the staged files.
    """
    source = ChainSource(spark, source_dir)
    dataset = Dataset(spark, target)
    staging_path = f"{dataset.root}/_inbox"
    logs_path = source.path("chain_logs")

    def count_staged_files() -> int:
        reader = spark.read.schema(SCHEMAS["chain_logs"])
        return (
            len(reader.parquet(staging_path).inputFiles())
            if dataset.folder.exists("_inbox")
            else 0
        )

    initial_file_count = count_staged_files()
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that path.
    source_feed = Feed(source, dataset, f"{logs_path[:-1]}[{logs_path[-1]}]")
    partitioned_logs = source_feed.tracked_logs().selectExpr(
        "* EXCEPT (family)", f"pmod(xxhash64(block_number), {batches}) AS part"
    )
    source_feed.start(
        partitioned_logs.writeStream.partitionBy("part").option("path", staging_path),
        "_inbox",
    ).awaitTermination()
    return Feed(
        source,
        dataset,
        staging_path,
        max((count_staged_files() - initial_file_count) // batches, 1),
    )
