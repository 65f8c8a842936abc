"""Cosine similarity search over the latent vectors of short passages, using random hyperplane LSH (Charikar, 2002).

A vector's signature is the sign bits of its coordinates after a random rotation. Each hash table keys the probes on a
subset of those bits, and a query window is compared only with the probes in its buckets. When capacity allows, a probe
is indexed under both values of its least certain bits, which reduces the number of tables and lookups. Key length and
table count grow with the number of probes, so a similar pair has the same collision probability at any index size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from statistics import NormalDist

import numpy as np

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.arrays import expand_ranges, expand_ranges_in_chunks
from nameloom.llm.latent_space import LatentSpace

register_pickle_by_value(__name__)

# Small enough that a paraphrase retaining two or three words still gives a window similar to a probe.
WINDOW_WORDS = 4

_SIGNATURE_BITS = 128
_LEAST_KEY_BITS, _MOST_OPEN_BITS = 18, 2
# The table count is chosen so that a pair with this cosine similarity is expected to collide in one table.
_TARGET_COSINE = 0.82
# Batch sizes chosen for CPU cache locality: few vectors per batch, and enough keys to process the tables one by one.
_VECTORS_AT_A_TIME = 1024
_KEYS_AT_A_TIME = 1 << 16
_PAIRS_AT_A_TIME = 1 << 15


class ProbeIndex:
    """LSH index of all sliding windows (probes) of a set of texts, given as flattened ``words`` and ``offsets``."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, space: LatentSpace, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self._space = _build_lsh_space(space, rng)
        self._directions = np.zeros((len(words), self._space.basis.shape[1]), np.int8)
        self._signatures = np.zeros((len(words), 2), np.uint64)
        for start, vectors in self._windows(words):
            batch = slice(start, start + len(vectors))
            self._signatures[batch] = _signatures(vectors)
            max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=1)
            self._directions[batch] = np.rint(vectors * (np.float32(127) / max_abs))
        self._lengths = np.sqrt(
            np.einsum("ij,ij->i", self._directions, self._directions, dtype=np.float32)
        )

        probes = expand_ranges(
            offsets[:-1], np.maximum(offsets[1:] - WINDOW_WORDS + 1, offsets[:-1])
        )[1]
        key_bits = max(len(probes).bit_length() - 1, _LEAST_KEY_BITS)
        wildcard_bits = int(
            np.clip(key_bits - 3 - len(probes).bit_length(), 0, _MOST_OPEN_BITS)
        )
        num_tables = math.ceil(1 / _collision_probability(key_bits, wildcard_bits, rng))
        # Each key bit is taken from one of two randomly shifted 32-bit quarters of the signature.
        self._quarters = rng.permuted(np.tile(np.arange(4), (num_tables, 1)), axis=1).T[
            :2
        ]
        self._shifts = rng.integers(0, 33 - key_bits, (2, num_tables, 1), np.int32)
        mask = rng.integers(0, 1 << key_bits, (num_tables, 1), np.int32)
        self._masks = mask, mask ^ (1 << key_bits) - 1
        self._first_buckets = np.arange(num_tables, dtype=np.int32)[:, None] << key_bits

        quarters = _quarters(self._signatures[probes])
        self._filed = np.empty((num_tables, len(probes) << wildcard_bits), np.int32)
        self._bucket_starts = np.zeros((num_tables << key_bits) + 1, np.int32)
        for table, bucket_sizes in enumerate(
            self._bucket_starts[1:].reshape(num_tables, -1)
        ):
            keys = self._keys(quarters, table)[None]
            for bit in (
                self._least_certain_bits(probes, table, key_bits)[:wildcard_bits]
                if wildcard_bits
                else ()
            ):
                keys = np.vstack([keys, keys ^ 1 << bit])
            self._filed[table] = probes.take(np.argsort(keys.ravel()), mode="wrap")
            bucket_sizes[:] = np.bincount(keys.ravel(), minlength=len(bucket_sizes))
        self._occupied = self._bucket_starts[1:] > 0
        np.cumsum(self._bucket_starts, dtype=np.int32, out=self._bucket_starts)

    def close_pairs(
        self, words: np.ndarray, offsets: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (window positions, probe positions, cosines) for colliding pairs that reach ``min_cosine``.

        A window and a probe with identical words always collide.
        """
        # Expected Hamming distance outside the shared key for a pair at min_cosine, plus one standard deviation.
        non_key_bits = _SIGNATURE_BITS - _LEAST_KEY_BITS + _MOST_OPEN_BITS
        max_distance = (
            non_key_bits * math.acos(min(min_cosine, 1)) / math.pi
            + math.sqrt(non_key_bits) / 2
        )
        signatures = np.vstack(
            [
                self._signatures[:0],
                *(_signatures(vectors) for _, vectors in self._windows(words)),
            ]
        )
        candidates = []
        for windows, probes in self._meetings(signatures):
            distances = np.bitwise_count(
                signatures.take(windows, 0) ^ self._signatures.take(probes, 0)
            )
            passed = np.flatnonzero(
                distances[:, 0] + distances[:, 1] <= int(max_distance)
            )
            candidates.append(windows[passed] << 32 | probes[passed])
            if sum(map(len, candidates)) >= _PAIRS_AT_A_TIME:
                yield self._verified(
                    np.concatenate(candidates), words, offsets, min_cosine
                )
                candidates = []
        if candidates:
            yield self._verified(np.concatenate(candidates), words, offsets, min_cosine)

    def _windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the vectors of all sliding windows in batches, as (start position, vectors)."""
        for start in range(0, len(words) - WINDOW_WORDS + 1, _VECTORS_AT_A_TIME):
            word_vectors = self._space.word_vectors(
                words[start : start + _VECTORS_AT_A_TIME + WINDOW_WORDS - 1]
            )
            bigram_vectors = word_vectors[:-1] + word_vectors[1:]
            yield start, bigram_vectors[:-2] + bigram_vectors[2:]

    def _keys(self, quarters: np.ndarray, tables: int | slice) -> np.ndarray:
        hash_params = zip(self._quarters, self._shifts, self._masks)
        first, second = (
            quarters[quarter_idx[tables]] >> shifts[tables] & masks[tables]
            for quarter_idx, shifts, masks in hash_params
        )
        return first | second

    def _least_certain_bits(
        self, probes: np.ndarray, table: int, key_bits: int
    ) -> np.ndarray:
        """Return one column of key bit positions per probe, sorted by ascending coordinate magnitude."""
        bit_positions = np.arange(key_bits)
        selectors = self._masks[1][table] >> bit_positions & 1
        coordinates = (
            32 * self._quarters[selectors, table]
            + self._shifts[selectors, table, 0]
            + bit_positions
        )
        return np.argsort(
            np.abs(self._directions[:, coordinates][probes]).astype(np.int32)
        ).T

    def _meetings(
        self, signatures: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (signature rows, probe positions) for all bucket collisions."""
        quarters = _quarters(signatures)
        tables_per_batch = _KEYS_AT_A_TIME // (len(signatures) + 1) + 1
        for tables in (
            slice(start, start + tables_per_batch)
            for start in range(0, len(self._filed), tables_per_batch)
        ):
            buckets = (
                self._keys(quarters, tables) | self._first_buckets[tables]
            ).ravel()
            hits = np.flatnonzero(self._occupied.take(buckets))
            buckets = buckets.take(hits)
            rows = hits - hits // len(signatures) * len(signatures)
            bucket_ranges = self._bucket_starts.take(buckets), self._bucket_starts.take(
                buckets + 1
            )
            for hit_idx, entries in expand_ranges_in_chunks(
                *bucket_ranges, _PAIRS_AT_A_TIME
            ):
                yield rows.take(hit_idx), self._filed.take(entries)

    def _verified(
        self,
        pairs: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
        min_cosine: float,
    ) -> tuple:
        """Deduplicate and verify candidates for ``close_pairs``, each packed as ``window << 32 | probe``."""
        pairs = np.sort(pairs)
        windows, probes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        cosines = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _VECTORS_AT_A_TIME):
            batch = slice(start, start + _VECTORS_AT_A_TIME)
            window_starts, counts = np.unique(windows[batch], return_counts=True)
            word_vectors = self._space.word_vectors(
                words[np.arange(WINDOW_WORDS)[:, None] + window_starts].ravel()
            )
            vectors = (
                word_vectors.reshape(WINDOW_WORDS, len(window_starts), -1)
                .sum(axis=0, dtype=np.int16)
                .astype(np.float32)
            )
            vectors /= np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1)[:, None]
            dot_products = np.vecdot(
                vectors.repeat(counts, 0),
                self._directions.take(probes[batch], 0).astype(np.float32),
            )
            cosines[batch] = dot_products / np.maximum(
                self._lengths.take(probes[batch]), 1
            )
        in_one_text = (
            windows + WINDOW_WORDS <= offsets[offsets.searchsorted(windows, "right")]
        )
        matches = np.flatnonzero((cosines >= min_cosine) & in_one_text)
        return windows[matches], probes[matches], cosines[matches]


def _build_lsh_space(space: LatentSpace, rng: np.random.Generator) -> LatentSpace:
    """Randomly rotate the space and quantize it so that window vectors fit in int16.

    The leading components correspond to common words. They are scaled down by their singular values; otherwise most
    windows would hash to a few buckets.
    """
    rank = len(space.singular_values)
    median_singular_value = np.median(space.singular_values) + 1e-9
    rotation = np.linalg.qr(rng.standard_normal((max(rank, _SIGNATURE_BITS),) * 2)).Q[
        :rank
    ]
    basis = (
        space.basis
        / np.clip(space.singular_values / median_singular_value, 1, 2)
        @ rotation
    )
    idf = np.maximum(np.rint(31 * space.idf / space.idf.max()), 1)
    return replace(
        space,
        idf=idf.astype(np.int16),
        basis=np.rint(127 * basis / np.abs(basis).max()).astype(np.int16),
    )


def _collision_probability(
    key_bits: int, wildcard_bits: int, rng: np.random.Generator
) -> float:
    """Estimate the per-table collision probability of a pair at ``_TARGET_COSINE``, averaged over random probes."""
    margins = np.sort(np.abs(rng.standard_normal((500, key_bits))))[:, wildcard_bits:]
    noise = NormalDist(0, math.tan(math.acos(_TARGET_COSINE)))
    return float(np.vectorize(noise.cdf)(margins).prod(axis=1).mean())


def _signatures(vectors: np.ndarray) -> np.ndarray:
    return (
        np.packbits(vectors[:, :_SIGNATURE_BITS] > 0, bitorder="little")
        .view(np.uint64)
        .reshape(-1, 2)
    )


def _quarters(signatures: np.ndarray) -> np.ndarray:
    return signatures.view(np.int32).T.copy()
