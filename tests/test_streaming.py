"""Tests that streaming jobs match their batch equivalents across restarts, replays and late-arriving data."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from nameloom.cli import main
from nameloom.jobs import JOBS
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import Dataset, Retention
from nameloom.streaming import jobs
from nameloom.streaming.feed import Feed
from tests.support.chain import TABLE_SCHEMAS, wallet, write_rows
from tests.support.compare import assert_rows_equal
from tests.support.hashes import ROOT_NODE, compute_namehash
from tests.support.model import ReferenceModel
from tests.support.unruly import generate_fuzzed_chain

STREAM_JOB_NAMES = [name for name in JOBS if name.startswith("stream_")]


def make_empty_feed(spark, chain, base_dir: Path) -> Feed:
    """Write the chain's non-log tables and return a feed with an empty log directory."""
    logs_dir = base_dir / "source" / "chain_logs.parquet"
    logs_dir.mkdir(parents=True)
    for table in TABLE_SCHEMAS.keys() - {"chain_logs"}:
        write_rows(table, chain.tables[table], logs_dir.with_name(f"{table}.parquet"))
    source = ChainSource(spark, str(logs_dir.parent))
    dataset = Dataset(spark, str(base_dir / "dataset"))
    return Feed(source, dataset, str(logs_dir), files_per_batch=1)


def write_logs_to_feed(feed: Feed, logs: list[dict]) -> Path:
    path = Path(feed.folder, f"{len(list(Path(feed.folder).iterdir()))}.parquet")
    write_rows("chain_logs", logs, path)
    return path


def delete_last_checkpoint_commits(feed: Feed) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(feed.dataset.root).glob("_streams/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOB_NAMES)
def test_job_resumes_with_late_and_duplicate_logs(spark, tmp_path, name):
    chain = generate_fuzzed_chain(seed=2, log_count=900)
    logs = sorted(
        chain.tables["chain_logs"], key=lambda log: log["block_timestamp"], reverse=True
    )
    feed = make_empty_feed(spark, chain, tmp_path)
    for batch_index, batch in enumerate([logs[:300], logs[600:], logs[200:700]]):
        write_logs_to_feed(feed, batch)
        result_df = JOBS[name](spark, feed.source.folder, feed.dataset.root)
        assert_rows_equal(
            result_df, getattr(ReferenceModel(feed.source.folder), name)()
        )
        if batch_index == 1:
            delete_last_checkpoint_commits(feed)


def test_upsert_writes_only_new_batch_without_rewriting_existing_files(
    spark, chain, tmp_path
):
    feed = make_empty_feed(spark, chain, tmp_path)
    table_dir = Path(feed.dataset.path(jobs.LATEST_ADDRESSES))
    write_logs_to_feed(
        feed,
        [
            chain.emit("addr_changed", compute_namehash(f"name{i}"), wallet(1))
            for i in range(200)
        ],
    )
    jobs.latest_addresses(feed).awaitTermination()
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")
    }

    write_logs_to_feed(
        feed,
        [
            chain.emit("addr_changed", compute_namehash(f"name{i}"), wallet(2))
            for i in range(50)
        ],
    )
    jobs.latest_addresses(feed).awaitTermination()
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    assert (
        spark.read.parquet(
            *map(str, set(table_dir.rglob("*.parquet")) - set(original_mtimes))
        ).count()
        == 50
    )
    latest_df = feed.dataset.read(jobs.LATEST_ADDRESSES)
    assert_rows_equal(
        latest_df.groupBy("latest.addr").count(), [(wallet(1), 150), (wallet(2), 50)]
    )


def test_stream_with_retention_policy_deletes_compacted_directories(
    spark, chain, tmp_path, monkeypatch
):
    monkeypatch.setattr("nameloom.sources.dataset._COMPACTED_TOGETHER", 2)
    feed = replace(make_empty_feed(spark, chain, tmp_path), retention=Retention(keep=1))
    for i in range(4):
        write_logs_to_feed(feed, [chain.emit("addr_changed", ROOT_NODE, wallet(i))])
    jobs.latest_addresses(feed).awaitTermination()
    assert_rows_equal(
        feed.dataset.stored_rows(jobs.LATEST_ADDRESSES).select("latest.addr"),
        [(wallet(3),)],
    )


def test_stream_command_deduplicates_logs_regardless_of_lateness(
    spark, chain, tmp_path
):
    feed = make_empty_feed(spark, chain, tmp_path)
    command = [
        "stream",
        "dedupe",
        "--source",
        feed.source.folder,
        "--target",
        feed.dataset.root,
    ]
    new_log, old_log = (
        chain.go_to(day).emit("new_ttl", ROOT_NODE, 1)
        for day in ("2025-06-01", "2019-02-01")
    )
    write_logs_to_feed(feed, [new_log] * 3000)
    assert main(command, spark) == 0
    os.utime(
        write_logs_to_feed(
            feed,
            [
                old_log,
                new_log,
                {**old_log, "loaded_at": old_log["loaded_at"] + timedelta(days=1)},
            ],
        ),
        (1e9, 1e9),
    )
    assert main(command, spark) == 0
    assert_rows_equal(
        feed.dataset.read(jobs.UNIQUE_LOGS).select("log_index"), [(0,), (1,)]
    )


def test_running_stream_picks_up_new_files(spark, chain, tmp_path):
    feed = replace(make_empty_feed(spark, chain, tmp_path), interval="100 milliseconds")
    query = jobs.priced_registrations(feed)
    try:
        write_logs_to_feed(feed, [chain.register("alice", "2030-01-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        feed.dataset.read(jobs.PRICED_REGISTRATIONS).select("name", "cost_usd"),
        [("alice", None)],
    )


def test_single_file_replay_uses_multiple_batches_and_resumes_from_checkpoint(
    spark, unruly_dir, tmp_path
):
    row_count = JOBS["stream_ingest"](spark, unruly_dir, str(tmp_path)).count()
    assert JOBS["stream_ingest"](spark, unruly_dir, str(tmp_path)).count() == row_count
    assert len(list(tmp_path.glob("_streams/ingested_logs/commits/[0-9]*"))) == 3


def test_stream_returns_empty_table_without_tracked_logs(run):
    assert run(JOBS["stream_daily_activity"]).isEmpty()
