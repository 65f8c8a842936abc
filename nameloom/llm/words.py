"""Vectorised word tokenisation for batches of texts within a task.

A word is a lowercased run of letters, marks and digits. In scripts that are written without spaces,
each character is a separate word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

# Characters per chunk, small enough for the working arrays to fit in the CPU cache.
CHUNK_CHARS = 1 << 17

# Bit flag set on a case-folded code point that forms a single-character word.
SINGLE_CHAR_WORD_FLAG = 1 << 21

# Code point ranges of Thai and Lao, Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)
_UNCACHED = np.iinfo(np.uint32).max
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    for text in texts:
        yield str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""


def in_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield the texts in order, in chunks of about ``CHUNK_CHARS`` characters, without splitting any text."""
    chunk, num_chars = [], 0
    for text in iter_texts(texts):
        chunk.append(text)
        num_chars += len(text) + 1
        if num_chars >= CHUNK_CHARS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


class WordTokenizer:
    """Tokenises batches of texts into words. If ``digits`` is false, digits are delimiters, like punctuation."""

    def __init__(self, digits: bool = True):
        self._categories = "LMN" if digits else "LM"
        self._folded = np.full(sys.maxunicode + 1, _UNCACHED, np.uint32)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def characters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased code points of all texts as a flat array, along with each text's offsets.

        Non-word characters map to 0, and every text is preceded and followed by a 0.
        """
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        folded = self._folded.take(code_points)
        if folded.max() == _UNCACHED:
            for code_point in np.flatnonzero(
                np.bincount(code_points[folded == _UNCACHED])
            ):
                self._folded[code_point] = self._fold(int(code_point))
            folded = self._folded.take(code_points)
        return folded, np.cumsum([0, *(len(text) + 1 for text in texts)])

    def words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit word hashes of all texts as a flat array, along with each text's offsets."""
        folded, offsets = self.characters(texts)
        in_word = folded != 0
        is_single_char = folded >= SINGLE_CHAR_WORD_FLAG
        word_starts = (
            np.flatnonzero(
                in_word[1:] & (~in_word[:-1] | is_single_char[1:] | is_single_char[:-1])
            )
            + 1
        )
        if len(folded) > len(self._powers):
            size = max(len(folded), 2 * CHUNK_CHARS)
            self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                size, pow(_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod()
        # Polynomial hash: sum the terms per word, then multiply by the inverse power to cancel the word's offset.
        sums = np.add.reduceat(folded * self._powers[: len(folded)], word_starts)
        return mix64(sums * self._inverse_powers[word_starts]), np.searchsorted(
            word_starts, offsets
        )

    def _fold(self, code_point: int) -> int:
        if unicodedata.category(chr(code_point))[0] not in self._categories:
            return 0
        is_single_char = any(
            first <= code_point <= last for first, last in _UNSPACED_SCRIPT_RANGES
        )
        return ord(chr(code_point).lower()[0]) | (
            SINGLE_CHAR_WORD_FLAG if is_single_char else 0
        )
