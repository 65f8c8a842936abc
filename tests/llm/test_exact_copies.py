"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nameloom.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_df,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.plans import collect_stage_metrics

pytestmark = pytest.mark.usefixtures("like_a_cluster")

LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n\x0b\x0c\r",
            "a b",
            "ab ",
            "a\u00a0b",
            "AB",
            "😀 x",
            "😀x\n",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
        ]
    ),
    *[
        (20, "twice"),
        (20, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
    ],
]


def find_exact_duplicates_brute_force(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        ids_by_content[re.sub("[\x20\x09-\x0d]", "", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in ids_by_content.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_matches_brute_force_on_edge_cases_and_ties(spark):
    documents_df = with_clashing_columns(
        make_df(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    )
    assert_rows_equal(
        mark_exact_duplicates(documents_df),
        find_exact_duplicates_brute_force(EDGE_CASE_ROWS),
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_clashing_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [
            row[:1]
            for row in find_exact_duplicates_brute_force(EDGE_CASE_ROWS)
            if row[3]
        ],
    )


def test_hot_key_forms_one_group_without_task_skew(spark):
    generator = TextGenerator()
    texts = [
        f"the same start, then {generator.text(2)}" if n % 2 else "hot" + " " * (n % 7)
        for n in range(6000)
    ]
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            rows_of(mark_exact_duplicates(make_texts_df(spark, texts)))
        ),
    )
    assert_rows_equal(actual, find_exact_duplicates_brute_force(list(enumerate(texts))))
    assert max(max(stage.rows_fetched, default=0) for stage in stages) < 1200


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column).cast("long") % 2)
    texts = [f"a start of over sixteen bytes {n % 5}" for n in range(40)]
    assert_rows_equal(
        mark_exact_duplicates(make_texts_df(spark, texts)),
        find_exact_duplicates_brute_force(list(enumerate(texts))),
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_texts_df(spark, [])).collect() == []
