"""Detect and collapse periodic runs (consecutive repetitions of a word sequence) in text.

Each text's words are compressed into a grammar. A run is fully contained in the lowest derivation tree node that
covers it, and crosses the boundary between that node's children. The runs crossing each nonterminal's boundary are
therefore computed once, mapped to every node of that nonterminal, and merged into maximal intervals.

All comparisons are exact. Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.llm.arrays import numbered, expand_ranges, expand_ranges_in_chunks
from nameloom.llm.frames import ColumnOrName, isolate_columns, null_to_empty, restore
from nameloom.llm.grammar import Grammar, build_re_pair_grammar

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_BATCH_BYTES = 1 << 19
_PERIOD_BATCH_SIZE = 1 << 18


def find_periodic_runs(
    documents: DataFrame,
    text: ColumnOrName = "text",
    *,
    min_length: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Add a ``runs`` column of (start, length, period), sorted by start and period, and a ``collapsed`` text column.

    Words are split on ASCII whitespace and indexed from 0. A run is a span of words with smallest period q that cannot
    be extended in either direction and has at least ``min_length`` words and at least ``min_repeats`` * q words. Runs
    may overlap or nest. The collapsed text drops every word that falls after the first period of any run, and joins
    the remaining words with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Texts are searched in full for every
    period, regardless of length. Duplicate rows are preserved, and empty input gives empty output. Existing ``runs``
    and ``collapsed`` columns are overwritten; all other columns are preserved.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    find_runs_udf = make_arrow_udf(
        lambda texts: _find_runs_in_batch(texts, min_length, min_repeats),
        _RESULT_SCHEMA,
    )
    runs_df = isolate_columns(documents, text=null_to_empty(text)).withColumn(
        "found", find_runs_udf("text")
    )
    return restore(
        runs_df, documents, {"runs": "found.runs", "collapsed": "found.collapsed"}
    )


def most_repetitive_run(runs: ColumnOrName) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if ``runs`` is empty."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def compute_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return three rows (starts, ends, periods) for the runs in the ``words`` sequences delimited by ``offsets``."""
    # Give each text its own word IDs, so pairs that are only frequent across texts stay out of the grammar.
    words = numbered(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32 | words
    )
    grammar = build_re_pair_grammar(words, offsets)
    crossing_runs = np.hstack(
        [
            np.empty((4, 0), np.int64),
            *_find_crossing_runs(words, grammar, min_length, min_repeats),
        ]
    )
    return _merge_to_maximal_runs(
        *_to_absolute_positions(_deduplicate_by_smallest_period(crossing_runs), grammar)
    )


class _LongestCommonExtensionIndex:
    """Answers longest common extension (LCE) queries using IDs for the repeated spans of 1, 2, 4, ... words.

    IDs are assigned by Karp-Miller-Rosenberg naming (1972). Spans that occur only once get the ID -1.
    """

    def __init__(self, words: np.ndarray):
        self._names: list[np.ndarray] = []
        positions, span_ids = np.arange(len(words)), words
        while (is_repeated := np.bincount(span_ids)[span_ids] > 1).any():
            level_ids = np.full(len(words) + 1, -1, np.int32)
            width = 1 << len(self._names)
            positions = positions[is_repeated]
            level_ids[positions] = span_ids[is_repeated]
            self._names.append(level_ids)
            positions = positions[level_ids[positions + width] >= 0]
            span_ids = numbered(
                level_ids[positions].astype(np.int64) << 32
                | level_ids[positions + width]
            )

    def alike(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count the matching words starting at both positions (before them if ``backwards``), up to ``max_lengths``."""
        lengths = np.zeros_like(left)
        for level, level_ids in reversed(list(enumerate(self._names))):
            active = np.flatnonzero(lengths + (1 << level) <= max_lengths)
            offsets = -lengths[active] - (1 << level) if backwards else lengths[active]
            left_ids = level_ids[left[active] + offsets]
            right_ids = level_ids[right[active] + offsets]
            lengths[active[(left_ids == right_ids) & (left_ids >= 0)]] += 1 << level
        return lengths


def _find_crossing_runs(
    words: np.ndarray, grammar: Grammar, min_length: int, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield rows of nonterminal, start, end and period for the runs that cross each nonterminal's boundary.

    Positions are relative to the nonterminal's first word.
    """
    lce_index = _LongestCommonExtensionIndex(words)
    symbols = np.flatnonzero(grammar.ends - grammar.starts >= min_length)
    starts = grammar.starts[symbols]
    middles = grammar.middles[symbols]
    ends = grammar.ends[symbols]
    # In a crossing run, the word at the boundary recurs one period later or one period earlier.
    for direction, max_distances in ((1, ends - middles - 1), (-1, middles - starts)):
        max_periods = np.minimum(max_distances, (ends - starts) // min_repeats)
        for symbol_idx, periods in expand_ranges_in_chunks(
            np.ones_like(max_periods), max_periods + 1, _PERIOD_BATCH_SIZE
        ):
            boundaries = middles[symbol_idx]
            matches = np.flatnonzero(
                words[boundaries] == words[boundaries + direction * periods]
            )
            symbol_idx = symbol_idx[matches]
            periods = periods[matches]
            left = boundaries[matches] - periods * (direction < 0)
            right = left + periods
            run_starts = left - lce_index.alike(
                left, right, left - starts[symbol_idx], backwards=True
            )
            run_ends = right + lce_index.alike(left, right, ends[symbol_idx] - right)
            candidates = np.stack(
                [
                    symbols[symbol_idx],
                    run_starts - starts[symbol_idx],
                    run_ends - starts[symbol_idx],
                    periods,
                ]
            )
            yield candidates[
                :,
                run_ends - run_starts >= np.maximum(min_length, min_repeats * periods),
            ]


def _deduplicate_by_smallest_period(crossing_runs: np.ndarray) -> np.ndarray:
    """Sort and deduplicate runs by (nonterminal, start, end), keeping the smallest period.

    Duplicates arise because multiples of a run's period produce the same interval.
    """
    sorted_runs = crossing_runs[:, np.lexsort(crossing_runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:3], prepend=-1).any(axis=0)]


def _to_absolute_positions(
    crossing_runs: np.ndarray, grammar: Grammar
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the absolute starts, ends and periods of the crossing runs at every node of their nonterminal."""
    symbols, starts, ends, periods = crossing_runs
    nodes = np.flatnonzero(np.isin(grammar.node_symbols, symbols))
    node_idx, run_idx = expand_ranges(
        *(
            symbols.searchsorted(grammar.node_symbols[nodes], side)
            for side in ("left", "right")
        )
    )
    node_offsets = grammar.node_starts[nodes[node_idx]]
    return (
        starts[run_idx] + node_offsets,
        ends[run_idx] + node_offsets,
        periods[run_idx],
    )


def _merge_to_maximal_runs(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Drop intervals contained in another with the same period, and sort the rest by start and period."""
    intervals = np.stack([starts, ends, periods])[
        :, np.lexsort((-ends, starts, periods))
    ]
    running_max_end = np.maximum.accumulate(intervals[2] << 32 | intervals[1])
    runs = intervals[:, np.diff(running_max_end, prepend=0) > 0]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_runs_in_batch(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BATCH_BYTES
    )
    chunk_offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return pa.concat_arrays(
        [
            _find_runs_in_chunk(texts[start:end], min_length, min_repeats)
            for start, end in pairwise(chunk_offsets)
        ]
    )


def _find_runs_in_chunk(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    raw_words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = _filter_list_elements(
        raw_words, pc.binary_length(raw_words.values).to_numpy() > 0
    )
    offsets = words.offsets.to_numpy()
    starts, ends, periods = compute_runs(
        numbered(words.values), offsets, min_length, min_repeats
    )

    run_offsets = starts.searchsorted(offsets).astype(np.int32)
    fields = {
        "start": starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
        "length": ends - starts,
        "period": periods,
    }
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.record_batch(fields).to_struct_array()
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=offsets[-1] + 1)
        for positions in (starts + periods, ends)
    )
    collapsed = pc.binary_join(
        _filter_list_elements(words, np.cumsum(start_counts - end_counts)[:-1] == 0),
        " ",
    )
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _filter_list_elements(lists: pa.Array, mask: np.ndarray) -> pa.Array:
    """Filter the elements of each list, using a boolean ``mask`` over the flattened values."""
    offsets = np.flatnonzero(mask).searchsorted(lists.offsets.to_numpy())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), lists.values.filter(mask))
