"""Tests for periodic run detection and its Re-Pair grammar, against a brute-force search over all periods."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nameloom.llm.arrays import numbered
from nameloom.llm.grammar import build_re_pair_grammar
from nameloom.llm.periodic_runs import (
    find_periodic_runs,
    most_repetitive_run,
    compute_runs,
)
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_executed_plan

# Generates sequences with nested repeats.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 4)), max_size=3).map(
        lambda parts: [word for part, repeats in parts for word in part * repeats][:150]
    ),
)


def find_runs_brute_force(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by checking each possible period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs_brute_force(
    words: list[str], runs: list[tuple[int, int, int]]
) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, min_size=1, max_size=3),
    st.sampled_from([2, 5, 24]),
    st.sampled_from([2, 3]),
)
def test_batched_runs_match_per_sequence_brute_force(
    sequences, min_length, min_repeats
):
    words = np.array(sum(sequences, []), np.int64)
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        [offset + start, offset + start + length, period]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in find_runs_brute_force(
            sequence, min_length, min_repeats
        )
    ]
    assert compute_runs(words, offsets, min_length, min_repeats).T.tolist() == expected


@settings(deadline=None)
@given(NESTED_REPEATS_STRATEGY.filter(len))
def test_parse_tree_is_complete_and_nodes_match_nonterminal_expansions(sequence):
    grammar = build_re_pair_grammar(
        numbered(np.array(sequence)), np.array([0, len(sequence)])
    )
    starts, middles, ends = (
        offsets[grammar.node_symbols]
        for offsets in (grammar.starts, grammar.middles, grammar.ends)
    )
    for node_start, start, end in zip(grammar.node_starts, starts, ends):
        assert sequence[node_start : node_start + end - start] == sequence[start:end]
    assert sorted(grammar.node_starts + middles - starts) == list(
        range(1, len(sequence))
    )


def test_most_frequent_pair_is_replaced_first_and_repeats_share_nonterminals():
    words = np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2])
    grammar = build_re_pair_grammar(words, np.array([0, 10]))
    assert words[grammar.starts[0] : grammar.ends[0]].tolist() == [1, 2]
    assert (
        len(
            build_re_pair_grammar(
                np.tile(np.arange(7), 10_000), np.array([0, 70_000])
            ).starts
        )
        < 40
    )


@pytest.mark.parametrize("steps", [100, 800])
def test_grammar_construction_scales_linearly_on_growing_prefixes(monkeypatch, steps):
    words = np.concatenate([np.arange(length) for length in range(steps)])
    key_counts = []
    monkeypatch.setattr(
        "nameloom.llm.grammar.numbered",
        lambda keys: key_counts.append(len(keys)) or numbered(keys),
    )
    build_re_pair_grammar(words, np.array([0, len(words)]))
    assert sum(key_counts) < 8 * len(words)


def test_runs_and_collapsed_text_match_brute_force(spark):
    generator, rng = TextGenerator(), random.Random(2)
    fibonacci, previous = ["a"], ["b"]
    while len(fibonacci) < 2000:
        fibonacci, previous = fibonacci + previous, fibonacci
    texts = [
        " ".join(fibonacci),
        " ".join(str(i.bit_count() % 2) for i in range(8192)),
        "".join(f"{i} " for length in range(60) for i in range(length)) * 3,
        "x " * 23,
        "\t" + "x\x0b\r\n" * 24,
        "x\xa0x\x1fx " * 30,
        ("a " * 30 + "b ") * 3,
        f"{generator.text(50)} {(generator.text(3000) + ' ') * 3}{generator.text(50)}",
        *(
            " ".join(
                generator.words(9)
                + generator.words(rng.randint(1, 30)) * rng.randint(1, 9)
            )
            for _ in range(300)
        ),
        *[None, "", " \n "] * 2,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = find_runs_brute_force(words)
        expected.append((doc_id, text, runs, collapse_runs_brute_force(words, runs)))
    result_df = find_periodic_runs(make_texts_df(spark, texts))
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_finds_nested_runs_in_million_word_text(spark):
    text = ("a " * 333_332 + "b ") * 3
    (row,) = find_periodic_runs(make_texts_df(spark, [text])).drop("text").collect()
    assert row.runs == [
        (0, 333_332, 1),
        (0, 999_999, 333_333),
        (333_333, 333_332, 1),
        (666_666, 333_332, 1),
    ]
    assert (
        [word for word, _ in groupby(row.collapsed.split())]
        == row.collapsed.split()
        == ["a", "b"]
    )


def test_most_repetitive_run_returns_first_on_tie(spark):
    texts = ["a b " * 24 + "c " * 24 + "d e f " * 23, "a b " * 24 + "c " * 25, "none"]
    result_df = find_periodic_runs(make_texts_df(spark, texts)).select(
        "doc_id", most_repetitive_run("runs")
    )
    assert_rows_equal(result_df, [(0, (0, 48, 2)), (1, (48, 25, 1)), (2, None)])


def test_handles_empty_input_and_clashing_columns_and_rejects_invalid_min_repeats(
    spark,
):
    assert find_periodic_runs(make_texts_df(spark, [])).collect() == []
    result_df = find_periodic_runs(
        with_clashing_columns(make_texts_df(spark, ["x " * 24])).selectExpr(
            "*", "0 AS runs"
        )
    )
    assert_clashing_columns_preserved(result_df)
    assert_rows_equal(result_df.select("runs", "collapsed"), [([(0, 24, 1)], "x")])
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(result_df, min_repeats=1)
