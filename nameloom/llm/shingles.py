"""Word shingling and MinHash sketches of the resulting sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.llm.frames import ColumnOrName, null_to_empty
from nameloom.llm.words import WordTokenizer, in_chunks, mix64

register_pickle_by_value(__name__)

SKETCH_TOKENS = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
).astype(np.uint32)
_HASH_STEP = np.uint64(0xD1B54A32D192ED03)
_SKETCH_RESULT_TYPE = pa.struct(
    [("digest", pa.binary()), ("size", pa.int64()), ("sketch", pa.binary())]
)


class Shingler:
    """Converts texts to sets of word n-grams of the given ``length``, each represented by a 64-bit hash.

    A shorter text yields one shingle covering all its words. A text with no words yields one shingle of its
    non-whitespace characters. No set is therefore empty, and such texts match only their exact duplicates.
    """

    def __init__(self, length: int):
        self._length = length
        self._scanner: WordTokenizer | None = None

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingles of each text."""
        for chunk in in_chunks(texts):
            yield from self._chunk_sets(chunk)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit ``digest``, ``size`` and MinHash ``sketch`` of each text's shingle set.

        Two sketches agree on each 16-bit token with probability equal to the Jaccard similarity of their sets.
        """
        rows = []
        for chunk in in_chunks(texts):
            sets = self._chunk_sets(chunk)
            offsets = np.cumsum([0, *map(len, sets[:-1])])
            shingles = np.concatenate(sets).astype(np.uint32)
            minhashes = np.array(
                [
                    np.minimum.reduceat(shingles * multiplier, offsets)
                    for multiplier in _MULTIPLIERS
                ]
            )
            for shingle_set, tokens in zip(sets, minhashes.T.astype(np.uint16)):
                rows.append(
                    (
                        hashlib.blake2b(shingle_set, digest_size=16).digest(),
                        len(shingle_set),
                        tokens.tobytes(),
                    )
                )
        return pa.array(rows, _SKETCH_RESULT_TYPE)

    def _chunk_sets(self, texts: list[str]) -> list[np.ndarray]:
        self._scanner = self._scanner or WordTokenizer()
        words, offsets = self._scanner.words(texts)
        ngrams = ngram_hashes(words, self._length)
        sets = []
        for text, start, end in zip(texts, offsets.tolist(), offsets[1:].tolist()):
            if end - start >= self._length:
                sorted_ngrams = np.sort(ngrams[start : end - self._length + 1])
                sets.append(
                    sorted_ngrams[
                        np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
                    ]
                )
            elif end > start:
                sets.append(ngram_hashes(words[start:end], end - start))
            else:
                fallback_hash = hashlib.blake2b(
                    "".join(text.split()).encode(), digest_size=8
                )
                sets.append(np.frombuffer(fallback_hash.digest(), np.uint64))
        return sets


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words that starts at each position."""
    num_ngrams = max(len(words) - length + 1, 0)
    hashes = words[:num_ngrams]
    for offset in range(1, length):
        hashes = hashes * _HASH_STEP + words[offset : offset + num_ngrams]
    return mix64(hashes)


def sketch_column(text: ColumnOrName, shingle_words: int) -> Column:
    """Apply ``Shingler.sketches`` to ``text`` and return the result as a struct column."""
    shingler = Shingler(shingle_words)
    return_type = "struct<digest: binary, size: long, sketch: binary>"
    return make_arrow_udf(lambda texts: shingler.sketches(texts), return_type)(
        null_to_empty(text)
    )


def sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of tokens per sketch."""
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(-1, SKETCH_TOKENS)
