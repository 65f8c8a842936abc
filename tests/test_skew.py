"""Tests that skew-aware operators split hot keys across tasks and still return complete results."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from nameloom.jobs import JOBS
from nameloom.operators import payments, trees
from nameloom.operators.components import connected_components
from nameloom.operators.joins import as_of_join, lookup_join
from nameloom.operators.sequences import CHUNK_COLUMN, ChunkedEvents
from tests.support.chain import OLD_RESOLVER, RESOLVER, at, wallet
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.hashes import ZERO_ADDRESS, compute_namehash, compute_reverse_node
from tests.support.model import ReferenceModel
from tests.support.plans import get_executed_plan, collect_stage_metrics

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_lookup_join_splits_hot_key_when_plain_join_cannot(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS load"
    )
    counts = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed_df.join(counts, "key", "left"))
    joined_df = lookup_join(skewed_df, counts, "key")
    assert "skew=true" in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df.groupBy("count").agg(F.count("*")), [(1, 20_000), (10_000, 10_000)]
    )


@pytest.mark.parametrize("name", ["registration_periods", "transactions_with_names"])
def test_hot_key_is_split_without_aqe(spark, configure, chain, tmp_path, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    chain.tick(2000)
    chain.emit("addr_changed", compute_namehash("hot.eth"), wallet(1))
    chain.emit("name_changed", compute_reverse_node(wallet(1)), "hot.eth")
    for i in range(3000):
        is_hot = i % 2 == 0
        renewal = chain.go_to(chain.now + timedelta(hours=5)).renew(
            "hot" if is_hot else f"cold{i % 300}", "2030-01-01"
        )
        tx_addresses = {
            "from_address": wallet(1 if is_hot else i),
            "to_address": None if is_hot else wallet(i),
        }
        chain.add(
            "chain_txs",
            transaction_hash=renewal["transaction_hash"],
            value_wei=0,
            **tx_addresses,
        )
    source_dir, rows = chain.write(tmp_path), []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(rows_of(JOBS[name](spark, source_dir)))
    )
    assert_rows_equal(rows, getattr(ReferenceModel(source_dir), name)())
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 3000
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.3 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)
    times = [
        at("1969-12-01") + timedelta(hours=rng.randrange(2500)) for _ in range(150)
    ]
    points = [
        (rng.choice(times[:60]), position, rng.choice([None, 1.0, rng.random()]))
        for position in range(150)
    ]
    rows = list(
        enumerate([None, at("1960-01-01"), at("2030-01-01"), *times, *[times[0]] * 80])
    )

    def get_price_as_of(time):
        candidates = [
            point
            for point in points
            if time and point[0] <= time and point[2] is not None
        ]
        return max(candidates)[2] if candidates else None

    prices = spark.createDataFrame(points, "time timestamp, position int, price double")
    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, time timestamp"),
        prices,
        "time",
        "price",
        "position",
    )
    assert_rows_equal(
        joined_df.select("id", "price"),
        [(row_id, get_price_as_of(time)) for row_id, time in rows],
    )


def test_chunks_are_balanced_with_hot_key_and_identical_timestamps(spark):
    events = spark.range(26_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key",
        "timestamp_seconds(0) AS block_timestamp",
        "id AS log_index",
        "'0x' AS transaction_hash",
    )
    chunk_sizes = [
        size
        for _, size in ChunkedEvents(events, "key")
        .rows.groupBy(CHUNK_COLUMN)
        .count()
        .collect()
    ]
    assert sum(chunk_sizes) == 26_000 and max(chunk_sizes) < 2 * 26_000 / 13


@pytest.mark.parametrize(
    "name",
    [
        "ownership_history",
        "registration_spells",
        "registration_bursts",
        "earned_revenue",
    ],
)
def test_histories_match_reference_across_chunk_boundaries(
    spark, chain, tmp_path, name
):
    rng, owner = random.Random(5), wallet(1)
    for step in range(900):
        # Ownership is fixed for a long interval, so some chunks contain no owner change or new registration.
        reassign_owner = not 300 < step < 700 and rng.random() < 0.2
        owner = wallet(rng.randrange(3)) if reassign_owner else owner
        label = rng.choice(["hot"] * 6 + ["warm"] * 3 + [f"cold{step % 20}"])
        chain.go_to(chain.now + timedelta(minutes=rng.choice([0, 0, 30, 61])))
        chain.emit("registry_transfer", compute_namehash(f"{label}.eth"), owner)
        expiry = f"{rng.randrange(2022, 2040)}-01-01"
        log = (
            chain.register(label, expiry, owner=owner)
            if reassign_owner
            else chain.renew(label, expiry, wei=step)
        )
        chain.tables["chain_logs"] += [log] * (step % 3)
    source_dir = chain.write(tmp_path)
    assert_rows_equal(
        JOBS[name](spark, source_dir), getattr(ReferenceModel(source_dir), name)()
    )


def test_address_histories_and_payments_match_reference_across_chunk_boundaries(
    spark, chain, tmp_path
):
    rng = random.Random(6)
    for step in range(1200):
        chain.go_to(chain.now + timedelta(days=rng.choice([0, 0, 1, 3])))
        node = compute_namehash(
            rng.choice(["hot"] * 6 + ["warm"] * 3 + [f"cold{step % 20}"])
        )
        # Resolvers are fixed for a long interval, so some chunks rely entirely on state carried from earlier chunks.
        if not 400 < step < 900 and rng.random() < 0.2:
            chain.emit(
                "new_resolver",
                node,
                rng.choice([RESOLVER, RESOLVER, OLD_RESOLVER, ZERO_ADDRESS]),
            )
        else:
            address = rng.choice([ZERO_ADDRESS, *[wallet(1)] * 20, wallet(2)])
            chain.emit(
                "addr_changed",
                node,
                address,
                address=rng.choice([RESOLVER] * 9 + [OLD_RESOLVER]),
            )
        tx_addresses = {
            "from_address": wallet(rng.randrange(5)),
            "to_address": wallet(rng.randrange(3)),
        }
        chain.add(
            "chain_txs",
            transaction_hash=f"0x{step}",
            value_wei=step % 7 * 10**17,
            **tx_addresses,
        )
    source_dir = chain.write(tmp_path)
    for job_name in ("address_history", "payments_by_name", "stray_payments"):
        assert_rows_equal(
            JOBS[job_name](spark, source_dir),
            getattr(ReferenceModel(source_dir), job_name)(),
        )


def test_payments_to_shared_address_do_not_fan_out_per_name(spark):
    # Name n switches from its own address to the shared one at hour n.
    # Payer p pays the shared address at hour p, and also pays address p (rounded up to an even number).
    history = spark.range(1, 2001).selectExpr(
        "string(id) AS node",
        "stack(2, string(id), timestamp_seconds(0), timestamp_seconds(3600 * id),"
        " 'shared', timestamp_seconds(3600 * id), NULL) AS (addr, valid_from, valid_to)",
    )
    transactions = spark.range(3000).selectExpr(
        "string(id) AS from_address",
        "1e18 AS value_wei",
        "stack(2, 'shared', timestamp_seconds(3600 * id), string(id + id % 2), timestamp_seconds(1))"
        " AS (to_address, block_timestamp)",
    )
    rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: rows.extend(rows_of(payments.payments_by_name(history, transactions))),
    )
    expected = [
        (str(n), 3000 - n + 2 * (n % 2 == 0), 3000 - n + (n % 2 == 0))
        for n in range(1, 2001)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert max(
        max(stage.rows_read, sum(stage.rows_fetched)) for stage in stages
    ) < 4 * (2000 + 3000)


def test_payments_to_shared_address_do_not_fan_out_with_staggered_intervals(spark):
    # Name n resolves to the shared address for 1,000 hours from hour n. Hourly payments cycle through 700 payers.
    history = spark.range(2000).selectExpr(
        "string(id) AS node",
        "'shared' AS addr",
        "timestamp_seconds(3600 * id) AS valid_from",
        "timestamp_seconds(3600 * (id + 1000)) AS valid_to",
    )
    transactions = spark.range(2500).selectExpr(
        "string(id % 700) AS from_address",
        "1e18 AS value_wei",
        "'shared' AS to_address",
        "timestamp_seconds(3600 * id) AS block_timestamp",
    )
    rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: rows.extend(rows_of(payments.payments_by_name(history, transactions))),
    )
    assert_rows_equal(
        [row[:3] for row in rows],
        [(str(n), min(1000, 2500 - n), min(700, 2500 - n)) for n in range(2000)],
    )
    # A naive join of names to payments would produce almost two million rows.
    assert max(max(stage.rows_read, sum(stage.rows_fetched)) for stage in stages) < (
        2000 + 2500
    ) * math.log2(2000)


def test_payment_burst_to_hot_address_is_split_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    # 6,000 payers pay within one minute. Half pay address 0; the rest are spread over 100 other addresses.
    intervals = spark.range(101).selectExpr(
        "string(id) AS addr",
        "timestamp_seconds(0) AS valid_from",
        "timestamp(NULL) AS valid_to",
    )
    transactions = spark.range(6000).selectExpr(
        "string(id) AS from_address",
        "1e18 AS value_wei",
        "string(if(id < 3000, 0, 1 + id % 100)) AS to_address",
        "timestamp_seconds(id % 60) AS block_timestamp",
    )
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.append(
            payments._sum_payments_by_bucket(transactions, intervals)
        ),
    )
    assert_rows_equal(
        results[0].groupBy("addr").sum("payments"),
        [(str(n), 30 if n else 3000) for n in range(101)],
    )
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 6000
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.25 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


def test_payment_attribution_handles_bulk_and_individual_address_changes(
    spark, chain, tmp_path
):
    rng = random.Random(7)
    nodes = [compute_namehash(f"name{i}") for i in range(40)]
    for node in nodes:
        chain.emit("new_resolver", node, RESOLVER)
    for step in range(400):
        chain.go_to(chain.now + timedelta(days=rng.choice([0, 1, 9])))
        if step < 120:
            chain.emit(
                "addr_changed",
                nodes[step % 40],
                wallet(100 + step // 2 if step < 40 else 1),
            )
        for node in {200: nodes[:30], 260: nodes[20:], 300: nodes[:5]}.get(step, []):
            chain.emit(
                "addr_changed",
                node,
                wallet(2 if step == 200 else rng.choice([1, 1, 3, 100])),
            )
        receiver = wallet(rng.choice([1, 2, 3, rng.randrange(100, 120)]))
        tx_addresses = {
            "from_address": wallet(rng.randrange(60)),
            "to_address": receiver,
        }
        chain.add(
            "chain_txs",
            transaction_hash=f"0x{step}",
            value_wei=step * 10**16,
            **tx_addresses,
        )
    source_dir = chain.write(tmp_path)
    assert_rows_equal(
        JOBS["payments_by_name"](spark, source_dir),
        ReferenceModel(source_dir).payments_by_name(),
    )


def test_registry_table_splits_hot_parent_without_aqe(
    spark, configure, chain, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    for parent in ["hot.eth", *(f"cold{i}.eth" for i in range(100))]:
        chain.create(parent)
    for i in range(400):
        hot_subname = f"a{i}.hot.eth"
        for name in (
            hot_subname,
            f"b{i}.hot.eth",
            f"c{i}.{hot_subname}",
            f"d{i}.cold{i % 100}.eth",
        ):
            chain.create(name)
    source_dir, rows = chain.write(tmp_path), []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(rows_of(JOBS["registry_table"](spark, source_dir)))
    )
    assert_rows_equal(rows, ReferenceModel(source_dir).registry_table())
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 1600
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.2 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


def test_invalid_names_are_spread_across_tasks_without_aqe(
    spark, configure, chain, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    chain.create("known.eth")
    chain.add(
        "name_characters",
        code_point=ord("a"),
        mapped_to="a",
        script="latin",
        is_mark=False,
        right_to_left=False,
    )
    invalid_names = [f"no good {i}" for i in range(3000)]
    for name in invalid_names:
        chain.add("typed_names", name=name)
    source_dir, rows = chain.write(tmp_path), []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(rows_of(JOBS["resolve_names"](spark, source_dir)))
    )
    assert_rows_equal(
        rows, [(name, None, None, None, "invalid_name") for name in invalid_names]
    )
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 3000
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.25 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


def test_connected_components_handles_path_star_and_pair_over_multiple_iterations(
    spark, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rng = random.Random(8)
    path = rng.sample(range(1000, 1300), 300)
    spokes = range(2001, 2150)
    edges = [
        *zip(path, path[1:]),
        *((spoke, 2150) for spoke in spokes),
        (3002, 3001),
        (3001, 3002),
        (4000, 4000),
    ]
    edges_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges] + [("5000", None)], "a string, b string"
    )
    components = [path, [*spokes, 2150], [3001, 3002]]
    expected = [
        (str(vertex), str(min(component)), len(component))
        for component in components
        for vertex in component
    ]
    assert_rows_equal(connected_components(edges_df, slice_edges=16), expected)


def test_connected_components_splits_hub_and_its_component_without_aqe(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges = spark.range(6001).selectExpr("id AS a", "3000L AS b")
    rows = []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(rows_of(connected_components(edges)))
    )
    assert_rows_equal(rows, [(vertex, 0, 6001) for vertex in range(6001)])
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 3000
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.25 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


def test_subtree_sizes_splits_hot_parent_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges = spark.range(6001).selectExpr(
        "string(id) AS node", "if(id = 0, 'top', '0') AS parent_node"
    )
    rows = []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(rows_of(trees.subtree_sizes(edges)))
    )
    assert_rows_equal(
        rows, [("0", 6000, 6000, 1), *((str(leaf), 0, 0, 0) for leaf in range(1, 6001))]
    )
    large_shuffles = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 3000
    ]
    assert large_shuffles and all(
        max(rows_per_task) < 0.25 * sum(rows_per_task)
        for rows_per_task in large_shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "resolutions_table",
        "registration_periods",
        "token_holders",
        "transactions_with_names",
        "lookalike_labels",
    ],
)
def test_results_match_reference_without_broadcast_joins(spark, unruly_dir, name):
    assert_rows_equal(
        JOBS[name](spark, unruly_dir), getattr(ReferenceModel(unruly_dir), name)()
    )
