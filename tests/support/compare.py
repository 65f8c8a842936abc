"""Compare query results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples. Structs and arrays also become tuples, and timestamps are timezone-aware."""
    return normalize_rows(df.toArrow().to_pylist())


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def normalize_rows(rows) -> list[tuple]:
    return sorted(map(_plain, rows), key=_sort_key)


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else normalize_rows(rows)
        for rows in (actual, expected)
    )
    for i, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert _close(
            actual_row, expected_row
        ), f"row {i} of {len(actual)} / {len(expected)}:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, value.timestamp() if isinstance(value, datetime) else value)


def _close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
