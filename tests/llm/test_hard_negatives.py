"""Test hard negative mining and its scores against brute-force inner products."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nameloom.llm.four_russians import BitPlanes
from nameloom.llm.hard_negatives import mine_hard_negatives
from tests.llm.samples import make_df, with_clashing_columns
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.plans import collect_stage_metrics

SCHEMA = "vec_id long, embedding array<double>, label int"


def mine_negatives(df, **options):
    return mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **options)


def mine_negatives_brute_force(rows: list[tuple]) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            candidate: sum(a * b for a, b in zip(vectors[anchor], vectors[candidate]))
            for candidate in vectors
        }
        candidates = sorted(
            set(vectors) - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in candidates if labels[candidate] == labels[anchor]
        ][:5]:
            positive_score = scores[positive]
            negatives = [
                n
                for n in candidates
                if labels[n] != labels[anchor]
                and 30 * positive_score <= 100 * scores[n] <= 90 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, n, positive_score, scores[n])
                for rank, n in enumerate(negatives[:10], 1)
            ]
    return triplets


def make_random_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, [rng.gauss(0, 0.2) for _ in range(13)], rng.randrange(4))
        for n in range(-20, num_rows - 20)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 40),
    st.integers(0, 18),
    st.integers(0, 1500),
    st.sampled_from([-1, 0, 1]),
)
def test_bit_plane_lookups_return_exact_inner_products(
    row_bits, anchor_bits, num_rows, offset_sign
):
    rng = np.random.default_rng(num_rows)
    rows = rng.integers(-(1 << row_bits), 1 << row_bits, (num_rows, 16)) + (
        offset_sign << row_bits
    )
    anchors = rng.integers(-(1 << anchor_bits), 1 << anchor_bits, (3, 16))
    assert (BitPlanes.of(rows).products(anchors) == anchors @ rows.T).all()


@pytest.mark.parametrize("shard_components", [400, 1 << 22])
def test_triplets_match_brute_force_regardless_of_shard_size(spark, shard_components):
    rows = make_random_rows(700)
    tied_rows = [(1000 + n, rows[n % 3][1], n % 4) for n in range(120)]
    edge_case_rows = [
        (2000, [0.0] * 13, 0),
        (2010, [], 1),
        (2020, [0.5], 2),
        (2030, [3e4] * 20, 3),
        (2040, [0.1] * 13, 77),
    ]
    opposite_rows = [(2050, [0.3] * 13, 88), (2051, [-0.3] * 13, 88)]
    rows += tied_rows + edge_case_rows + opposite_rows
    assert_rows_equal(
        mine_negatives(make_df(spark, rows, SCHEMA), shard_components=shard_components),
        mine_negatives_brute_force(rows),
    )


@pytest.mark.parametrize("weight", [(1 << 15) - 1, 1 << 15, (1 << 31) - 1, 1 << 31])
def test_inner_products_are_exact_at_lookup_table_dtype_boundaries(weight):
    anchors = np.array([[weight - 15, *[1] * 15], [15 - weight, *[-1] * 15]])
    for rows in (np.ones((2, 16), np.int64), np.array([[3] * 16, [-4] * 16])):
        assert (BitPlanes.of(rows).products(anchors) == anchors @ rows.T).all()


def test_finds_positives_with_high_cardinality_labels(spark):
    rows = [
        (vec_id, vector, vec_id % 331) for vec_id, vector, _ in make_random_rows(1500)
    ]
    assert_rows_equal(
        mine_negatives(make_df(spark, rows, SCHEMA)), mine_negatives_brute_force(rows)
    )


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((n, [float(x)], 1) for n, x in enumerate([29, 30, 90, 91], 2)),
    ]
    assert_rows_equal(
        mine_negatives(make_df(spark, rows, SCHEMA), scale=1),
        [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)],
    )


def test_ignores_invalid_rows_duplicates_and_extra_columns(spark):
    rows = make_random_rows(80)
    vector = rows[0][1]
    non_finite_rows = [
        (100 + 10 * n, [x, *vector[1:]], 1)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    invalid_rows = [
        *non_finite_rows,
        (None, vector, 1),
        (200, None, 1),
        (210, vector, None),
        (5, vector, 9),
    ]
    assert_rows_equal(
        mine_negatives(
            with_clashing_columns(make_df(spark, rows * 2 + invalid_rows, SCHEMA))
        ),
        mine_negatives_brute_force(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [1.0], 1)]])
def test_returns_no_triplets_without_rows_anchors_or_candidates(spark, rows):
    result_df = mine_negatives(make_df(spark, rows, SCHEMA))
    assert (
        result_df.collect() == []
        and [dtype for _, dtype in result_df.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )


def test_raises_if_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_negatives(make_df(spark, [(0, [1e9], 1), (1, [1e9], 1)], SCHEMA))


def test_hot_label_and_vector_do_not_cause_task_skew(spark, like_a_cluster):
    rows = [
        row if row[0] % 2 else (row[0], [0.25] * 13, 0)
        for row in make_random_rows(1500)
    ]
    actual = []
    embeddings_df = make_df(spark, rows, SCHEMA)
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            rows_of(mine_negatives(embeddings_df, shard_components=1000))
        ),
    )
    assert_rows_equal(actual, mine_negatives_brute_force(rows))
    large_shuffle_reads = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 1500
    ]
    assert large_shuffle_reads and all(
        max(rows_per_task) < 0.25 * sum(rows_per_task)
        for rows_per_task in large_shuffle_reads
    )
