"""Latent semantic analysis (LSA) of short passages using TF-IDF, sparse random projection and randomised SVD.

Projecting before the SVD (Papadimitriou, Raghavan, Tamaki and Vempala, 1998) keeps the matrices small. It
also lets rare words contribute to the leading singular vectors, whereas a plain truncated SVD would
retain only common words. This matters because rare words are the strongest signal of a copied passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.totals import sum_over_partitions
from nameloom.llm.words import WordTokenizer, in_chunks

register_pickle_by_value(__name__)

# Words per segment. A passage spans two segments, so passages with a stride of one segment overlap by half.
PASSAGE_WORDS = 16
PROJECTED_SIZE = 512

_TERM_BITS = 18
_NUM_TERMS = 1 << _TERM_BITS
_COLUMNS_PER_TERM = 2
_PASSAGE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Passages:
    """Texts split into segments, each a row of ``PASSAGE_WORDS`` word hashes, with 0 for padding and duplicates.

    Deduplicating within a row keeps repeated spam from outweighing the neighbouring words. Every text has
    an even number of rows, and ``first_rows`` holds the row offsets that delimit the texts.
    """

    terms: np.ndarray
    first_rows: np.ndarray

    @classmethod
    def cut(cls, words: np.ndarray, offsets: np.ndarray) -> Passages:
        """Split the output of ``WordTokenizer.words`` into segments."""
        lengths = np.diff(offsets)
        first_rows = np.append(0, np.cumsum(2 * -(-lengths // (2 * PASSAGE_WORDS))))
        terms = np.zeros((first_rows[-1], PASSAGE_WORDS), np.uint64)
        terms.ravel()[
            np.arange(len(words))
            + np.repeat((first_rows * PASSAGE_WORDS - offsets)[:-1], lengths)
        ] = words
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(terms, first_rows)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the IDF of each hashed term, and the passage matrix's leading singular values and vectors."""

    idf: np.ndarray
    singular_values: np.ndarray
    basis: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes. Summing the vectors of adjacent rows gives their combined embedding."""
        return _tf_idf(terms, self.idf) @ self.basis

    def word_vectors(self, words: np.ndarray) -> np.ndarray:
        """Embed each word individually by looking up only the basis rows that it projects to."""
        row_indices = (
            columns + PROJECTED_SIZE * (signs < 0)
            for columns, signs in _project_terms(words)
        )
        vectors, *components = (
            self._signed_basis.take(indices, axis=0) for indices in row_indices
        )
        for component in components:
            vectors += component
        vectors *= self.weights(words)[:, None]
        return vectors

    def weights(self, words: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each word."""
        return self.idf.take(_term_indices(words))

    @cached_property
    def _signed_basis(self) -> np.ndarray:
        return np.vstack([self.basis, -self.basis])


def fit_latent_space(
    texts: DataFrame, rank: int = 128, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit an LSA model to all passages in the ``text`` column, using two passes plus one per power iteration.

    The passage matrix A is never materialized. Each task computes A.T @ A @ Q over its own passages for a
    random Q, the partial products are summed across the cluster, and the Nystrom method (Halko, Martinsson
    and Tropp, 2011) recovers the singular vectors from that small matrix.
    """
    counts = sum_over_partitions(texts, _count_document_frequencies, (_NUM_TERMS + 1,))
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)
    broadcast_idf = texts.sparkSession.sparkContext.broadcast(idf)

    product = np.random.default_rng(seed).standard_normal(
        (PROJECTED_SIZE, min(rank + 8, PROJECTED_SIZE))
    )
    for _ in range(power_iterations + 1):
        directions = np.linalg.qr(product).Q
        product = sum_over_partitions(
            texts,
            lambda batches: _gram_product(batches, broadcast_idf.value, directions),
            directions.shape,
        )
    # A small shift keeps the factorisation stable when there are fewer passages than directions.
    shift = 1e-5 * np.linalg.norm(product) + 1e-12
    product += shift * directions
    cholesky_factor = np.linalg.cholesky(
        (directions.T @ product + product.T @ directions) / 2
    )
    vectors, values, _ = np.linalg.svd(
        np.linalg.solve(cholesky_factor, product.T).T, full_matrices=False
    )
    return LatentSpace(
        idf,
        np.sqrt(np.maximum(values**2 - shift, 0))[:rank],
        vectors[:, :rank].astype(np.float32),
    )


def _term_indices(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _TERM_BITS)).view(np.int64)


def _project_terms(terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each term's projected column indices and values that carry their signs, both taken from its hash bits."""
    for i in range(_COLUMNS_PER_TERM):
        bits = (terms >> np.uint64(16 * i)).astype(np.int16)
        yield bits & (PROJECTED_SIZE - 1), bits


def _tf_idf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the projected TF-IDF vector of each row."""
    # An unpickled array has its own dtype instance, which would send ``add.at`` down its slow path.
    weights = idf.view(np.float32).take(_term_indices(terms)) * (terms != 0)
    vectors = np.zeros((len(terms), PROJECTED_SIZE), np.float32)
    row_starts = np.arange(0, vectors.size, PROJECTED_SIZE)[:, None]
    for columns, signs in _project_terms(terms):
        np.add.at(
            vectors.ravel(),
            (row_starts + columns).ravel(),
            np.copysign(weights, signs).ravel(),
        )
    return vectors


def _iter_passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    tokenizer = WordTokenizer()
    for batch in batches:
        for chunk in in_chunks(batch["text"]):
            terms = Passages.cut(*tokenizer.words(chunk)).terms
            for start in range(0, len(terms), _PASSAGE_BATCH_SIZE):
                yield terms[start : start + _PASSAGE_BATCH_SIZE]


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the segments that contain each term. The last element is the total number of non-empty segments."""
    counts = np.zeros(_NUM_TERMS + 1, np.int64)
    for terms in _iter_passage_batches(batches):
        np.add.at(counts, _term_indices(terms[terms != 0]), 1)
        counts[-1] += np.count_nonzero(terms.any(axis=1))
    return counts


def _gram_product(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    product = np.zeros(directions.shape)
    directions = directions.astype(np.float32)
    for terms in _iter_passage_batches(batches):
        passages = _tf_idf(terms.reshape(-1, 2 * PASSAGE_WORDS), idf)
        product += passages.T @ (passages @ directions)
    return product
