"""Exact inner products of integer vectors by table lookup: the Four Russians method (Arlazarov et al., 1970).

Candidates are stored as bit planes, packed eight dimensions per byte. For each group of eight dimensions, an anchor
has a lookup table of all 256 subset sums of its components. Indexing the table with a byte gives the product of one
plane with the anchor for that group, and shifting and adding across the planes gives the full inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

GROUP_DIMENSIONS = 8

# Number of candidates scored per tile, small enough for their accumulators to stay in the CPU cache.
_TILE_ROWS = 1024


@dataclass(frozen=True)
class BitPlanes:
    """Vectors stored as unsigned offsets from ``least`` in ``packed[plane, group, row]``, most significant plane first."""

    packed: np.ndarray
    least: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> BitPlanes:
        """Pack the rows of an int64 matrix into as few planes as possible. Its width must be a multiple of eight."""
        min_value = vectors.min(initial=0)
        unsigned = (vectors - min_value).view(np.uint64)
        shifts = reversed(range(max(int(unsigned.max(initial=0)).bit_length(), 1)))
        planes = [
            np.packbits(
                (unsigned >> np.uint64(shift)).astype(np.uint8) & 1, 1, "little"
            ).T
            for shift in shifts
        ]
        return cls(np.ascontiguousarray(planes), int(min_value))

    def between(self, start: int, end: int) -> BitPlanes:
        """Return a zero-copy view of the vectors in ``[start, end)``."""
        return BitPlanes(self.packed[:, :, start:end], self.least)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products with every vector, one row per anchor. Results that fit in 64 bits are exact."""
        # The L1 norm bounds each plane's product, which usually allows 16-bit lookup tables and per-plane sums.
        max_l1_norm = np.abs(anchors.astype(float)).sum(axis=1).max()
        table_dtype = _smallest_int_dtype(max_l1_norm)
        score_dtype = _smallest_int_dtype(
            max_l1_norm * (2.0 ** len(self.packed) - self.least)
        )
        tables = subset_sums(anchors.astype(table_dtype))
        num_rows = self.packed.shape[2]
        offsets = (anchors.sum(axis=1) * self.least).astype(score_dtype)
        scores = np.empty((len(anchors), num_rows), score_dtype)
        for start in range(0, num_rows, _TILE_ROWS):
            tile = self.packed[:, :, start : start + _TILE_ROWS].astype(np.intp)
            tile_sums = np.zeros((tile.shape[2], len(anchors)), score_dtype)
            for plane in tile:
                plane_sums = tables[0].take(plane[0], axis=0)
                for table, subsets in zip(tables[1:], plane[1:]):
                    plane_sums += table.take(subsets, axis=0)
                tile_sums <<= 1
                tile_sums += plane_sums
            scores[:, start : start + _TILE_ROWS] = (tile_sums + offsets).T
        return scores


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build ``tables[group, subset, anchor]``, the sum of the anchor components selected by the bitmask ``subset``."""
    components = anchors.T.reshape(-1, GROUP_DIMENSIONS, len(anchors))
    tables = np.zeros(
        (len(components), 1 << GROUP_DIMENSIONS, len(anchors)), anchors.dtype
    )
    for bit in range(GROUP_DIMENSIONS):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def _smallest_int_dtype(max_value: float) -> type:
    return next(
        (dtype for dtype in (np.int16, np.int32) if max_value <= np.iinfo(dtype).max),
        np.int64,
    )
