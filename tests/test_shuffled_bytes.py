"""Tests that dataset builds and repairs keep shuffle bytes per log low. All hashes are synthetic."""

import random
from pathlib import Path

import pytest

from nameloom.defaults import AS_OF
from nameloom.operators.incremental import high_water_marks
from nameloom.plans import store, tables
from nameloom.plans.stages import STAGES, Run, run_stages
from nameloom.protocol import ETH_NODE
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import Dataset
from tests.support.chain import at, wallet
from tests.support.compare import rows_of
from tests.support.plans import collect_stage_metrics

LOG_COUNT = 4000
NODE = "0x" + "5c" * 32


@pytest.fixture
def build(spark, chain, tmp_path_factory) -> Run:
    """Return a full-rebuild context for one node's ownership transfers, one per transaction, with 1% duplicated."""
    rng = random.Random(1)
    for _ in range(LOG_COUNT):
        chain.emit(
            "registry_transfer",
            NODE,
            wallet(1),
            transaction_hash="0x" + rng.randbytes(32).hex(),
        )
    chain.tables["chain_logs"] += chain.tables["chain_logs"][::100]
    return Run(
        ChainSource(spark, chain.write(tmp_path_factory.mktemp("chain"))),
        Dataset(spark),
        full=True,
    )


def measure_shuffle_bytes_per_log(spark, action) -> float:
    return (
        sum(stage.bytes_shuffled for stage in collect_stage_metrics(spark, action))
        / LOG_COUNT
    )


def test_sorting_raw_logs_shuffles_fewer_bytes_per_log_than_hex_hash_length(
    spark, build
):
    assert (
        measure_shuffle_bytes_per_log(spark, lambda: run_stages(build, ["extraction"]))
        < 64
    )
    columns = ("transaction_hash", "block_hash", "data", "topics")
    stored_df = build.dataset.read(tables.RAW_LOGS)
    assert rows_of(stored_df.select(*columns)) == rows_of(
        build.source.logs().select(*columns)
    )


def test_distinct_event_count_shuffles_transaction_hashes_only_for_duplicate_logs(
    spark, build
):
    run_stages(build, ["setup", "extraction", "registry_decoding", "registry_state"])
    assert (
        measure_shuffle_bytes_per_log(
            spark, lambda: run_stages(build, ["registry_collections"])
        )
        < 32
    )
    assert rows_of(
        build.dataset.read(tables.REGISTRY_ACTIVITY).select("node", "total_events")
    ) == [(NODE, LOG_COUNT)]


def hashed(sql_expr: str) -> str:
    return f"concat('0x', sha2(string({sql_expr}), 256))"


def write_label_dictionary(dataset: Dataset, num_labels: int) -> None:
    columns = (
        "unhex(sha2(string(id), 256)) AS labelhash",
        "concat('listed', id) AS label",
    )
    dataset.replace(
        tables.LABEL_DICT, dataset.spark.range(num_labels).selectExpr(*columns)
    )


def test_node_naming_does_not_shuffle_unused_labels_or_leaf_names(
    spark, like_a_cluster
):
    context = Run(None, Dataset(spark))
    events = spark.range(LOG_COUNT).selectExpr(
        "'new_owner' AS kind",
        "timestamp_seconds(0) AS block_timestamp",
        *(f"0L AS {column}" for column in ("block_number", "log_index")),
        *(f"'0x' AS {column}" for column in ("transaction_hash", "owner", "resolver")),
        f"if(id = 1, {hashed('-2')}, '{ETH_NODE}') AS node",
        f"{hashed('id')} AS label",
        f"{hashed('-id')} AS child_node",
    )
    context.dataset.replace(tables.DECODED_REGISTRY, events)
    write_label_dictionary(context.dataset, 20 * LOG_COUNT)
    assert (
        measure_shuffle_bytes_per_log(spark, lambda: STAGES["registry_state"](context))
        < 20 * 32
    )
    assert (
        measure_shuffle_bytes_per_log(spark, lambda: STAGES["registry"](context)) < 32
    )
    names = {
        name
        for (name,) in rows_of(context.dataset.read(tables.REGISTRY).select("name"))
    }
    assert names == {
        "listed1.listed2.eth",
        *(f"listed{i}.eth" for i in range(LOG_COUNT) if i != 1),
    }


def test_append_leaves_no_scratch_copy_and_does_not_shuffle_new_events(
    spark, build, like_a_cluster
):
    dataset = build.dataset
    scratch_dir = Path(build.dataset.root).parent
    existing_paths = set(scratch_dir.glob("step-*"))
    store.append_raw_logs(build.source, dataset)
    logs = dataset.read(tables.RAW_LOGS)
    assert logs.count() == build.source.logs().count()
    assert dataset.version(tables.RAW_LOGS).notes == high_water_marks(logs)

    events = spark.range(2 * LOG_COUNT).selectExpr(
        f"{hashed('id')} AS transaction_hash",
        "0L AS log_index",
        "id AS block_number",
        "timestamp_seconds(id) AS block_timestamp",
        "'name_migrated' AS kind",
    )
    store.append_registrar_events(events.where(f"block_number < {LOG_COUNT}"), dataset)
    assert (
        measure_shuffle_bytes_per_log(
            spark, lambda: store.append_registrar_events(events, dataset)
        )
        < 8
    )
    assert dataset.read(tables.DECODED_REGISTRAR).count() == 2 * LOG_COUNT
    assert set(scratch_dir.glob("step-*")) == existing_paths


def test_period_label_lookup_shuffles_only_entries_with_missing_or_conflicting_labels(
    spark, build, like_a_cluster
):
    # The first three names each have a second event: a conflicting label, a null label and a migration, respectively.
    events = spark.range(LOG_COUNT + 3).selectExpr(
        f"if(id = {LOG_COUNT + 2}, 'name_migrated', 'controller_renewed') AS kind",
        f"{hashed('-id')} AS transaction_hash",
        "timestamp_seconds(id) AS block_timestamp",
        f"{hashed(f'id % {LOG_COUNT}')} AS labelhash",
        f"if(id <= {LOG_COUNT}, concat('own', id), NULL) AS name",
        *(
            f"1L AS {column}"
            for column in ("log_index", "expires", "cost", "base_cost", "premium")
        ),
    )
    renewals = events.where("kind != 'name_migrated'")
    build.dataset.replace(
        tables.DECODED_CONTROLLER, renewals.union(renewals.where("name = 'own7'"))
    )
    build.dataset.replace(
        tables.DECODED_REGISTRAR, events.where("kind = 'name_migrated'")
    )
    write_label_dictionary(build.dataset, 5 * LOG_COUNT)
    assert (
        measure_shuffle_bytes_per_log(
            spark, lambda: run_stages(build, ["registration_periods"])
        )
        < 400
    )
    expected_labels = [f"own{LOG_COUNT}", "own1", "listed2"] * 2 + [
        f"own{i}" for i in range(3, LOG_COUNT)
    ]
    stored_df = build.dataset.read(tables.REGISTRATION_PERIODS)
    assert sorted(label for (label,) in stored_df.select("label").collect()) == sorted(
        expected_labels
    )


def test_latest_record_selection_does_not_shuffle_records_written_once(spark, build):
    # The first 100 nodes receive a later address update.
    events = spark.range(LOG_COUNT + 100).selectExpr(
        "'addr_changed' AS kind",
        "'AddrChanged' AS event_name",
        f"'{wallet(1)}' AS address",
        f"{hashed(f'id % {LOG_COUNT}')} AS node",
        f"{hashed('-id')} AS transaction_hash",
        "timestamp_seconds(id) AS block_timestamp",
        "id AS block_number",
        "0L AS log_index",
        f"left({hashed('id / 7')}, 42) AS addr",
    )
    run_stages(build, ["call_mining"])
    build.dataset.replace(tables.DECODED_RESOLVER, events)
    assert (
        measure_shuffle_bytes_per_log(
            spark, lambda: run_stages(build, ["resolver_state"])
        )
        < 48
    )
    stored_df = build.dataset.read(tables.RESOLVER_STATE).select(
        "node", "addr", "transaction_hash"
    )
    assert rows_of(stored_df) == rows_of(
        events.where("block_number >= 100").select(*stored_df.columns)
    )
