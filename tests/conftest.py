"""Shared fixtures: the Spark session, sample tables and synthetic chain data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from nameloom import build_session
from tests.support.chain import ChainBuilder
from tests.support.unruly import generate_fuzzed_chain


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    )


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return generate_fuzzed_chain(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture
def chain() -> ChainBuilder:
    return ChainBuilder()


@pytest.fixture
def run(spark, chain, tmp_path_factory):
    """Return a function that runs a job on the current contents of the ``chain`` fixture."""
    return lambda job, **options: job(
        spark, chain.write(tmp_path_factory.mktemp("chain")), **options
    )
