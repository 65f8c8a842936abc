"""Tests for rebuilding, refreshing, backfilling and backing up a dataset, mostly through the CLI."""

import logging
import shutil
from pathlib import Path

import pytest

from nameloom.cli import main
from nameloom.jobs import JOBS
from nameloom.operators import incremental, records
from nameloom.plans import ingestion, lookups, tables
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import Dataset
from nameloom.sources.versions import Table
from tests.support.chain import at
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.model import ReferenceModel


@pytest.fixture(scope="module")
def model(unruly_dir):
    return ReferenceModel(unruly_dir)


@pytest.fixture(scope="module")
def source(spark, unruly_dir):
    return ChainSource(spark, unruly_dir)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def inject_resolvers_failure(monkeypatch) -> None:
    monkeypatch.setattr(records, "resolvers", lambda df: df.select("no_such_column"))


@pytest.mark.parametrize(
    "job", [ingestion.extract_logs_incremental, ingestion.registrar_events_append]
)
def test_incremental_jobs_are_idempotent(spark, unruly_dir, tmp_path, job):
    first_run_rows = rows_of(job(spark, unruly_dir, str(tmp_path)))
    assert rows_of(job(spark, unruly_dir, str(tmp_path))) == first_run_rows


def test_merging_changes_produces_new_snapshot_and_is_idempotent(
    spark, unruly_dir, model, tmp_path
):
    changes_df = lookups.resolution_changes(spark, unruly_dir, str(tmp_path))
    merged_df = Dataset(spark, str(tmp_path)).read(tables.RESOLUTIONS)
    assert_rows_equal(merged_df, model.resolutions_table())
    assert_rows_equal(
        incremental.apply_changes(merged_df, changes_df, "node"), merged_df
    )
