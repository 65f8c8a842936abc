"""Build straight-line grammars for a batch of sequences using Re-Pair (Larsson and Moffat, 1999).

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. A replacement cannot increase
any pair's count, so each pass replaces all pairs that do not overlap a more frequent one. Once no pair repeats, the
remaining symbols are merged pairwise until a single symbol derives each sequence.

Counts with the same leading bits are treated as tied. Otherwise, a text with steadily decreasing pair counts, such as
"a, a b, a b c, ...", would have only one pair replaced per full pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.arrays import numbered, non_overlapping_mask

register_pickle_by_value(__name__)

# Fibonacci hashing constant (odd, near 2^32 / golden ratio). Breaks ties so that each pass replaces many nearby pairs.
_HASH_MULTIPLIER = 0x9E3779B1
_COUNT_BITS = 3


@dataclass(frozen=True)
class Grammar:
    """The nonterminals of a grammar, numbered from 0, and the nodes of its derivation trees.

    A representative occurrence of nonterminal ``n`` covers the words in ``[starts[n], ends[n])``, and its right child
    starts at ``middles[n]``. Across all trees, node ``i`` is nonterminal ``node_symbols[i]`` at ``node_starts[i]``.
    """

    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    node_symbols: np.ndarray
    node_starts: np.ndarray


def build_re_pair_grammar(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build the grammar for the sequences in ``words`` delimited by ``offsets``. Word ids must be below ``len(words)``."""
    sequence = _SymbolSequence(words, offsets)
    batches = [
        (np.empty(0, np.int64),) * 5,
        *sequence.replace_repeated_pairs(),
        *sequence.join_the_rest(),
    ]
    return Grammar(*map(np.concatenate, zip(*batches)))


class _SymbolSequence:
    """The remaining symbols, each stored at the position of its first word."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self._symbols = words.copy()
        self._bounds = offsets
        self._nonterminals = 0
        self._end_of = np.arange(1, len(words) + 1)
        self._start_before = np.arange(-1, len(words))
        self._stands = np.ones(len(words), bool)

    def replace_repeated_pairs(self) -> Iterator[tuple[np.ndarray, ...]]:
        # Track each pair by the start of its right symbol. Positions whose pair is unique are never revisited.
        right_starts = np.delete(np.arange(len(self._symbols) + 1), self._bounds)
        while len(right_starts):
            left_starts = self._start_before[right_starts]
            pair_ids = numbered(
                self._symbols[left_starts] << 32 | self._symbols[right_starts]
            )
            overlaps_next = right_starts[:-1] == left_starts[1:]
            equals_next = pair_ids[:-1] == pair_ids[1:]
            is_counted = non_overlapping_mask(
                np.append(False, overlaps_next & equals_next)
            )
            counts = np.bincount(pair_ids[is_counted])
            ignored_bits = np.maximum(np.frexp(counts)[1] - _COUNT_BITS, 0)
            priorities = (
                counts >> ignored_bits << (ignored_bits + 32)
                | np.arange(len(counts)) * _HASH_MULTIPLIER & 0xFFFFFFFF
            )
            is_repeated = (counts > 1)[pair_ids]
            conflicts = np.flatnonzero(
                overlaps_next & ~equals_next & is_repeated[:-1] & is_repeated[1:]
            )
            left_pairs = pair_ids[conflicts]
            right_pairs = pair_ids[conflicts + 1]
            is_selected = counts > 1
            is_selected[
                np.where(
                    priorities[left_pairs] < priorities[right_pairs],
                    left_pairs,
                    right_pairs,
                )
            ] = False
            should_replace = is_selected[pair_ids] & is_counted
            yield self._join(
                left_starts[should_replace], numbered(pair_ids[should_replace])
            )
            right_starts = right_starts[is_repeated & ~should_replace]

    def join_the_rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        starts = np.flatnonzero(self._stands)
        while True:
            offsets = starts.searchsorted(self._bounds)
            pair_counts = np.diff(offsets) // 2
            if not pair_counts.any():
                return
            new_ids = np.arange(pair_counts.sum())
            yield self._join(
                starts[
                    2 * new_ids
                    + np.repeat(
                        offsets[:-1] - 2 * (np.cumsum(pair_counts) - pair_counts),
                        pair_counts,
                    )
                ],
                new_ids,
            )
            starts = starts[self._stands[starts]]

    def _join(self, starts: np.ndarray, new_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge the symbols at ``starts`` with their successors into new nonterminals, given as zero-based ``new_ids``."""
        middles = self._end_of[starts]
        ends = self._end_of[middles]
        symbols = self._nonterminals + new_ids
        self._symbols[starts] = len(self._symbols) + symbols
        self._end_of[starts], self._start_before[ends], self._stands[middles] = (
            ends,
            starts,
            False,
        )
        representatives = np.empty(new_ids.max(initial=-1) + 1, np.int64)
        representatives[new_ids] = np.arange(len(new_ids))
        self._nonterminals += len(representatives)
        return (
            starts[representatives],
            middles[representatives],
            ends[representatives],
            symbols,
            starts,
        )
