"""Vectorized BPE merging over many pre-tokens, using an inverted index from token pairs to their positions.

Only ranks that occur in the input are processed, in ascending order. Each step merges all occurrences of one pair and
indexes the new pairs this creates. Entries invalidated by a merge are deleted lazily, when their rank is processed.
The cost therefore scales with the number of merges performed rather than with the vocabulary size.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.arrays import non_overlapping_mask

register_pickle_by_value(__name__)

# Sentinel for a missing token. Used as a position, it points to the trailing padding slot, which holds no token.
_NONE = -1
_PAIR_BATCH_SIZE = 1 << 16


class MergeRules:
    """A vocabulary's merge ``rules`` in rank order, each a tuple of (left, right, merged) token IDs."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._keys, self._ranks = np.array(
            [*sorted(ranks.items()), (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        first_use: dict[int, int] = {}
        for rank, (left, right, _) in reversed(list(enumerate(rules))):
            first_use[left] = first_use[right] = rank
        # True if an earlier rule consumes the merged token, and so must run before this rule's next occurrence.
        self.outranked = np.array(
            [
                first_use.get(merged, rank) < rank
                for rank, (*_, merged) in enumerate(rules)
            ]
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or -1 if no rule matches."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)


class PairIndex:
    """Linked lists of ``tokens`` with an index of adjacent pairs. ``offsets`` delimits the non-empty pre-tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, merges: MergeRules):
        self._merges, self._bounds = merges, offsets
        self._tokens = np.append(tokens, _NONE).astype(np.int32)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._previous[offsets] = self._next[offsets - 1] = _NONE
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(positions), _PAIR_BATCH_SIZE):
            self._enter(positions[start : start + _PAIR_BATCH_SIZE])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies, and return the resulting tokens and the pre-token offsets into them."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._tokens != _NONE)
        return self._tokens[remaining], remaining.searchsorted(self._bounds)

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        matches = np.sort(np.concatenate(self._lists.pop(rank)))
        matches = matches[
            (self._tokens[matches] == left)
            & (self._tokens[self._next[matches]] == right)
        ]
        if self._merges.outranked[rank]:
            is_leftmost = (
                np.diff(self._bounds.searchsorted(matches, "right"), prepend=0) > 0
            )
            self._enter(matches[~is_leftmost])
            matches = matches[is_leftmost]
        elif left == right:
            matches = matches[
                non_overlapping_mask(
                    np.append(False, self._next[matches[:-1]] == matches[1:])[
                        : len(matches)
                    ]
                )
            ]

        right_positions = self._next[matches]
        successors = self._next[right_positions]
        self._tokens[matches], self._tokens[right_positions] = merged, _NONE
        self._next[matches], self._previous[successors] = successors, matches
        # The pair between two adjacent merges already starts at a match, so avoid indexing it twice.
        predecessors = self._previous[matches]
        predecessors[1:][predecessors[1:] == matches[:-1]] = _NONE
        self._enter(np.concatenate([predecessors, matches]))

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        ranks = self._merges.ranks_of(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._lists:
                heapq.heappush(self._active, rank)
            self._lists.setdefault(rank, []).append(positions[start:end])
