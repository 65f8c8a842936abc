"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from nameloom.jobs import JOBS
from nameloom.operators import incremental
from nameloom.operators.joins import bloom_prefilter
from nameloom.plans import derive
from nameloom.sources.chain import ChainSource
from tests.support.chain import REGISTRY, RESOLVER, STRANGER, wallet
from tests.support.plans import get_executed_plan, collect_stage_metrics

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def source(spark, unruly_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    return ChainSource(spark, unruly_dir)


def extract_pushed_filters(plan: str) -> str:
    return re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]


@pytest.mark.parametrize(
    ("name", "log_scans", "shuffles", "python_steps"),
    [
        ("resolver_eth_addresses", 1, 1, 0),
        ("resolver_text_records", 1, 2, 0),
        ("resolver_text_keys", 1, 2, 0),
        ("text_record_lookup", 1, 2, 0),
        ("nonempty_resolvers", 1, 2, 1),
        ("name_nodes", 1, 1, 1),
        ("decode_by_catalog", 1, 1, 0),
        ("registry_owners", 1, 1, 1),
        ("registry_resolvers", 1, 1, 0),
        ("name_hierarchy", 1, 4, 1),
        ("reverse_claim_audit", 1, 4, 2),
        ("live_text_records", 2, 6, 0),
        ("text_key_usage", 1, 5, 0),
        ("token_holders", 1, 6, 0),
        ("active_names_by_month", 1, 4, 0),
        ("approx_hot_nodes", 1, 1, 0),
    ],
)
def test_plan_has_expected_scan_shuffle_and_python_udf_counts(
    spark, source, name, log_scans, shuffles, python_steps
):
    plan = get_executed_plan(JOBS[name](spark, source.folder))
    assert plan.count("chain_logs.parquet") == log_scans
    assert len(re.findall(r"[+:]- Exchange ", plan)) == shuffles
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search(
        r"[+:]- Filter .*topics", plan
    ), "the scan's filter is not in generated code"
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|BroadcastExchange", plan
    )


def test_decoding_requires_no_python_udf_or_shuffle(source):
    assert not re.search("Python|Exchange", get_executed_plan(derive.events(source)))


def test_scan_pushes_down_contract_filters_and_prunes_columns(source):
    plan = get_executed_plan(derive.events(source, "addr_changed").select("node"))
    assert RESOLVER in extract_pushed_filters(
        plan
    ) and REGISTRY not in extract_pushed_filters(plan)
    assert "GreaterThanOrEqual(block_timestamp" in extract_pushed_filters(plan)
    assert (
        "ReadSchema: struct<block_timestamp:timestamp,address:string,topics:array<string>>"
        in plan
    )


def test_high_water_marks_are_pushed_down_to_scan(source):
    marks = incremental.high_water_marks(
        derive.tracked_logs(source).where("block_timestamp < '2022-01-01'")
    )
    plan = get_executed_plan(
        incremental.filter_logs_after_marks(source.logs(), source.contracts(), marks)
    )
    assert "GreaterThan(block_number" in extract_pushed_filters(plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("extract_raw_logs", "chain_logs"),
        ("gas_spend_usd", "chain_txs"),
        ("periods_with_transactions", "chain_txs"),
    ],
)
def test_unrelated_rows_are_read_once_and_never_shuffled(
    spark, chain, run, name, table
):
    chain.tick(2000)
    tx_fields = {
        "from_address": wallet(1),
        "value_wei": 0,
        "gas_used": 1,
        "gas_price": 1,
    }
    for label in ("alice", "bobby"):
        log = chain.register(label, "2030-01-01")
        chain.add(
            "chain_txs",
            transaction_hash=log["transaction_hash"],
            to_address=log["address"],
            **tx_fields,
        )
    unrelated_row = {
        **chain.tables[table][0],
        "address": STRANGER,
        "to_address": STRANGER,
    }
    chain.tables[table] += [
        {**unrelated_row, "transaction_hash": f"0x{i}"} for i in range(20_000)
    ]
    stages = collect_stage_metrics(spark, lambda: run(JOBS[name]).collect())
    assert 20_000 <= sum(stage.rows_read for stage in stages) < 21_000
    assert sum(sum(stage.rows_fetched) for stage in stages) < 500


def test_exclude_stored_logs_scans_only_overlapping_block_range(source):
    logs = derive.tracked_logs(source)
    plan = get_executed_plan(
        incremental.exclude_stored_logs(
            logs.where("year(block_timestamp) = 2024"), source.logs()
        )
    )
    assert (
        "LessThanOrEqual(block_number" in plan.split("FileScan")[-1]
        and "Aggregate" not in plan
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 40)
    filtered_df = bloom_prefilter(df, keys_df, "id")
    assert (
        filtered_df.where("id % 40 = 0").count() == 5_000
        and filtered_df.count() < 7_000
    )
