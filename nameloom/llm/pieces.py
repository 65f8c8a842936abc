r"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens within which merges apply.

Pre-tokens are the matches of the standard GPT-2 pattern, computed by comparing the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

# English contraction suffixes, each of which forms one pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# All letters, numbers and whitespace are in the first four Unicode planes.
_NUM_CLASSIFIED_CODE_POINTS = 4 << 16


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point according to ``tokenizers``, whose Unicode version may not match Python's."""
    characters = "".join(
        "\0" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(_NUM_CLASSIFIED_CODE_POINTS)
    )
    classes = np.full(_NUM_CLASSIFIED_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


class PreTokenizer:
    """Batch pre-tokenizer. Each of the ``added_tokens`` is one pre-token; the text around it is split separately."""

    def __init__(self, classes: np.ndarray, added_tokens: Iterable[str]):
        self._classes = classes
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def cut(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the UTF-8 encoded pre-tokens of all texts, and each text's offsets into it."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        added_spans = [
            match.span()
            for span in pairwise(text_offsets.tolist())
            for match in self._added.finditer(joined, *span)
        ]
        # Pad so that the two-character lookahead after the last apostrophe stays in bounds.
        code_points = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), np.uint32)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[text_offsets] = is_boundary[np.array(added_spans, np.intp)] = True
        is_start = self._openings(code_points, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start[: len(joined) + 1])

        data = f"{joined}\0".encode()
        byte_offsets = (
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            .take(starts)
            .astype(np.int32)
        )
        pre_tokens = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        )
        return pre_tokens, starts.searchsorted(text_offsets)

    def _openings(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. A split is forced wherever ``is_boundary`` is set."""
        char_classes = self._classes.take(code_points, mode="clip")
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
        is_last_whitespace = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:]
        )
        is_start[:-1] |= is_last_whitespace
        is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start
