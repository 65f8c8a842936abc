"""Tests that interval aggregations match a brute-force aggregation of each interval's points."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from nameloom.operators.intervals import aggregate_since, aggregate_within_intervals
from tests.support.compare import assert_rows_equal

INTERVALS_SCHEMA = "number int, key string, valid_from timestamp, valid_to timestamp"
POINTS_SCHEMA = "key string, time timestamp, party int, amount double, least double"
AGGREGATIONS = {"amount": F.sum, "least": F.min}


def day(offset: int | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def run_totals_within(spark, intervals: list[tuple], points: list[tuple]):
    input_dfs = spark.createDataFrame(
        intervals, INTERVALS_SCHEMA
    ), spark.createDataFrame(points, POINTS_SCHEMA)
    return aggregate_within_intervals(
        *(df.coalesce(1) for df in input_dfs), "key", AGGREGATIONS, "party", "parties"
    )


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate points with tied and pre-epoch timestamps, duplicate rows, and null keys, times and parties."""
    rng, rows = random.Random(1), []
    for _ in range(600):
        key = rng.choice(["hot"] * 6 + ["cold", None])
        day_offset = rng.choice([None, *range(-50, 150, 2)])
        rows.append(
            (
                key,
                day(day_offset),
                rng.choice([None, *range(40)]),
                rng.random(),
                rng.random(),
            )
        )
    return rows + rows[:50]


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Generate intervals: some open-ended, empty, reversed or duplicated, or with a null key, null start or no points."""
    rng = random.Random(2)
    rows = [("hot", None, day(9)), *[("hot", day(0), day(60))] * 3]
    for _ in range(400):
        key, start = rng.choice(["hot"] * 6 + ["cold", "unused", None]), rng.randrange(
            -60, 160
        )
        end = rng.choice(
            [
                None,
                start,
                start - 4,
                start + 1,
                *(start + rng.randrange(150) for _ in range(8)),
            ]
        )
        rows.append((key, day(start), day(end)))
    return [(interval_id, *row) for interval_id, row in enumerate(rows)]


def compute_expected_totals(
    points: list[tuple], key: str | None, start: datetime | None, end: datetime | None
) -> tuple:
    since_start = [
        point
        for point in points
        if key and start and point[0] == key and point[1] and point[1] >= start
    ]
    if not (
        in_interval := [
            point[2:] for point in since_start if end is None or point[1] < end
        ]
    ):
        return None, None, 0
    parties, amounts, least_values = zip(*in_interval)
    return sum(amounts), min(least_values), len(set(parties) - {None})


def test_interval_totals_and_distinct_counts_match_brute_force(
    spark, intervals, points
):
    assert_rows_equal(
        run_totals_within(spark, intervals, points),
        [(*row, *compute_expected_totals(points, *row[1:])) for row in intervals],
    )


def test_aggregate_since_matches_brute_force(spark, intervals, points):
    intervals_df = spark.createDataFrame(intervals, INTERVALS_SCHEMA)
    points_df = spark.createDataFrame(points, POINTS_SCHEMA)
    result_df = aggregate_since(
        intervals_df, "valid_from", points_df, ["key"], AGGREGATIONS
    ).select("number", *AGGREGATIONS)
    assert_rows_equal(
        result_df,
        [
            (interval_id, *compute_expected_totals(points, key, start, None)[:2])
            for interval_id, key, start, _ in intervals
        ],
    )


def test_small_amount_keeps_precision_between_large_amounts(spark):
    payments = [
        ("a", day(i), 1, amount, 0.0) for i, amount in enumerate([1e30, 1.0, 1e30])
    ]
    result_df = run_totals_within(
        spark, [(0, "a", day(0), None), (1, "a", day(1), day(2))], payments
    )
    assert_rows_equal(
        result_df.select("number", "amount", "parties"), [(0, 2e30, 1), (1, 1.0, 1)]
    )


def test_empty_inputs_return_no_rows(spark):
    assert run_totals_within(spark, [], []).collect() == []
