"""Encode text to byte-level BPE token ids, and decode token ids back to text.

Each task pre-tokenizes its partition into pieces, builds one pair index over the distinct pieces, and applies each
merge rank once across all of them. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nameloom.functions.python import (
    make_arrow_udf,
    broadcast_object,
    register_pickle_by_value,
)
from nameloom.llm.arrays import chunk_slices
from nameloom.llm.frames import (
    ColumnOrName,
    column,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.llm.pair_index import MergeRules, PairIndex
from nameloom.llm.pieces import PreTokenizer, character_classes
from nameloom.llm.words import iter_texts, in_chunks

register_pickle_by_value(__name__)

# Vocabulary files map these bytes to the same code point, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_TOKEN_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id (``spellings``), single-byte ids, merge rules and ``added`` token ids."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: MergeRules
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Other tokenizer types raise ``ValueError``."""
        config = json.loads(Path(path).read_text("utf-8"))
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE; it differs in: {', '.join(unsupported)}"
            )
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(n): byte for n, byte in enumerate(non_printable, 256)
        }
        ids = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        token_bytes = [b""] * (max((ids | added).values()) + 1)
        for token, token_id in (ids | added).items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            pa.array(token_bytes, pa.binary()),
            np.array(
                [
                    ids[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            MergeRules(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            added,
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, added: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Load a ``tiktoken`` rank file, where each line holds a Base64 token and its id, which is also its rank.

        The format has no ``added`` tokens or pre-tokenizer pattern, so texts are split with the pattern in ``pieces``.
        It has no merge list either, since any adjacent pair that forms a token may merge. However, a token's bytes
        always merge in the same order regardless of context, so its merge rule is the last step of encoding the
        token on its own. Raises ``ValueError`` if a token cannot be reached this way.
        """
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ids = {b64decode(token): int(rank) for token, rank in lines}
        added = dict(added or {})
        token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, token_id in chain(
            ids.items(), zip(map(str.encode, added), added.values())
        ):
            token_bytes[token_id] = token
        merged_tokens = (token for token in sorted(ids, key=ids.get) if len(token) > 1)
        return cls(
            pa.array(token_bytes, pa.binary()),
            np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
            MergeRules(
                [(*_find_last_merge(token, ids), ids[token]) for token in merged_tokens]
            ),
            added,
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: ColumnOrName = "text",
    *,
    match_added_tokens: bool = True,
    round_trip: bool = False,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``token_ids`` column that matches the vocabulary's source library when run without a post-processor.

    Added tokens, such as the end-of-text marker, are encoded as their own ids. Disable ``match_added_tokens``
    to encode them as ordinary text. ``round_trip`` also adds the ``decoded`` column that ``decode`` would produce,
    computed in the same task. Each pair index covers about ``index_bytes`` of a partition's text, which bounds
    task memory without affecting the results.

    Null and empty texts produce no tokens, and texts are never truncated. Equal pairs are merged left to right.
    Duplicate rows are kept, and empty input gives empty output. Input columns with the same name as an output
    column are overwritten; all other columns are preserved.
    """
    pre_tokenizer = PreTokenizer(
        character_classes(), vocabulary.added if match_added_tokens else ()
    )
    get_encoder = broadcast_object(
        documents.sparkSession,
        _Encoder(vocabulary, pre_tokenizer, match_added_tokens, index_bytes),
    )

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for ids in encoder.encode(batches):
            decoded = (
                _decode_to_text(ids, encoder.vocabulary.spellings)
                if round_trip
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encode_udf = make_arrow_udf(
        encode_partition, "struct<ids: array<int>, decoded: string>"
    )
    work_df = isolate_columns(documents, text=null_to_empty(text)).withColumn(
        "encoded", encode_udf("text")
    )
    output_columns = {"token_ids": "encoded.ids"} | (
        {"decoded": "encoded.decoded"} if round_trip else {}
    )
    return restore(work_df, documents, output_columns)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: ColumnOrName = "token_ids"
) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid UTF-8, such as
    a list truncated mid-character, is replaced with U+FFFD. Lists of any length are decoded in full, duplicate rows
    are kept, and empty input gives empty output. An existing ``decoded`` column is overwritten; all other columns
    are preserved.
    """
    get_token_bytes = broadcast_object(df.sparkSession, vocabulary.spellings)
    decode_udf = make_arrow_udf(
        lambda id_lists: _decode_to_text(id_lists, get_token_bytes()), "string"
    )
    return restore(
        isolate_columns(df, ids=column(token_ids).cast("array<long>")),
        df,
        {"decoded": decode_udf("ids")},
    )


@dataclass(frozen=True)
class _Encoder:
    vocabulary: Vocabulary
    cutter: PreTokenizer
    match_added_tokens: bool
    index_bytes: int

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token id lists for all texts in a partition, in input order."""
        buffer, buffered_bytes = [], 0
        for texts in chain.from_iterable(map(in_chunks, batches)):
            buffer.append(self.cutter.cut(texts))
            buffered_bytes += buffer[-1][0].total_values_length + 64 * len(texts)
            if buffered_bytes >= self.index_bytes:
                yield from self._encode_together(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._encode_together(buffer)

    def _encode_together(
        self, chunks: Sequence[tuple[pa.Array, np.ndarray]]
    ) -> Iterator[pa.Array]:
        dict_encoded = pa.concat_arrays(
            [pieces for pieces, _ in chunks]
        ).dictionary_encode()
        ids_by_piece = self._merge(dict_encoded.dictionary)
        start = 0
        for pieces, offsets in chunks:
            tokens = ids_by_piece.take(dict_encoded.indices.slice(start, len(pieces)))
            start += len(pieces)
            yield pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply the BPE merges and return the token id list for each distinct piece."""
        offsets = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy()))
        byte_ids = self.vocabulary.byte_ids.take(
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        )
        tokens, offsets = PairIndex(
            byte_ids, offsets, self.vocabulary.merges
        ).merge_all()
        merged = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if not self.match_added_tokens:
            return merged
        added = self.vocabulary.added
        added_id_lists = pa.array(
            [[token_id] for token_id in added.values()], merged.type
        )
        return pc.coalesce(
            added_id_lists.take(pc.index_in(pieces, pa.array(added, pa.binary()))),
            merged,
        )


def _decode_to_text(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    chunks = chunk_slices(
        id_lists.value_lengths().fill_null(0).to_numpy(), _TOKEN_BATCH_SIZE
    )
    texts = (
        text
        for chunk in chunks
        for text in iter_texts(_decode_to_bytes(id_lists[chunk], token_bytes))
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def _decode_to_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    list_offsets = np.append(
        0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    # Each list's token bytes are already contiguous in the data buffer, so only the offsets need rebuilding.
    _, token_offsets, data = token_bytes.take(valid_ids).buffers()
    text_offsets = pa.py_buffer(
        np.frombuffer(token_offsets, np.int32).take(list_offsets)
    )
    return pa.Array.from_buffers(pa.binary(), len(id_lists), [None, text_offsets, data])


def _find_last_merge(token: bytes, ids: Mapping[bytes, int]) -> tuple[int, int]:
    """Merge the token's bytes in ascending rank order and return the ids of the last two parts."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ids[left + right], pos)
            for pos, (left, right) in enumerate(pairwise(parts))
            if left + right in ids
        ]
        if not candidates:
            raise ValueError(f"no merges lead to the token {token!r}")
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ids[parts[0]], ids[parts[1]]


def _find_unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    checks = {
        "model": model.get("type") != "BPE" or any(map(model.get, model_options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "added_tokens": any(
            token.get(flag) for token in config["added_tokens"] for flag in token_flags
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
