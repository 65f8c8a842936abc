"""Array utilities shared by code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the half-open ranges ``[start, end)`` into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items whose total ``sizes`` exceed ``chunk_size`` by at most one item."""
    offsets, start = np.append(0, np.cumsum(sizes)), 0
    while start < len(sizes):
        end = int(offsets.searchsorted(offsets[start] + chunk_size))
        yield slice(start, end)
        start = end


def expand_ranges_in_chunks(
    starts: np.ndarray, ends: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``expand_ranges`` in chunks of about ``chunk_size`` values, without splitting a range."""
    for chunk in chunk_slices(ends - starts, chunk_size):
        range_indices, values = expand_ranges(starts[chunk], ends[chunk])
        yield range_indices + chunk.start, values


def numbered(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``keys`` as zero-based integer ids, assigned in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def non_overlapping_mask(overlaps_previous: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from left to right: every other pair in an overlapping run such as ``aaaaa``."""
    positions = np.arange(len(overlaps_previous))
    return (positions - np.maximum.accumulate(positions * ~overlaps_previous)) % 2 == 0
