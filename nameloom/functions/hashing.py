"""Hash functions that identify labels and names. Hashes are returned as ``0x`` plus 64 lowercase hex digits."""

from __future__ import annotations

import binascii

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nameloom.functions import abi, keccak
from nameloom.functions.python import make_arrow_udf, register_pickle_by_value

register_pickle_by_value(__name__, keccak.__name__)


def hash_to_bytes(column: str) -> Column:
    """Parse 64 hex digits (case-insensitive, ``0x`` optional) into 32 bytes, or null if malformed."""
    digits = f"substring(cast({column} AS binary), -64)"
    has_valid_length = (
        f"octet_length({column}) = if(startswith({column}, '0x'), 66, 64)"
    )
    return F.expr(f"if({has_valid_length}, unhex({digits}), NULL)")


def hash_to_hex(column: str) -> Column:
    """Format a binary hash as ``0x``-prefixed lowercase hex."""
    return F.expr(abi.add_hex_prefix(abi.to_hex_digits(column)))


def labelhash(label: str) -> Column:
    """Compute the Keccak-256 hash of a string column's UTF-8 bytes, without normalization."""
    return _keccak_udf(F.expr(f"cast({label} AS binary)"))


def child_node(parent: str, label_hash: str) -> Column:
    """Compute the child node from a parent node and a label hash, or null if either is not a valid hash."""
    return _keccak_udf(F.concat(hash_to_bytes(parent), hash_to_bytes(label_hash)))


def name_node(name: str) -> Column:
    """Compute the namehash of a dotted name after ASCII lowercasing, or null if any label is empty."""
    return _namehash_udf(
        F.expr(f"if(contains(concat('.', {name}, '.'), '..'), NULL, {name})")
    )


def reverse_node(wallet: str) -> Column:
    """The node at which a wallet claims its name: that of ``<40 digits>.addr.reverse``."""
    return _namehash_udf(F.expr(f"concat(substring({wallet}, 3), '.addr.reverse')"))


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    fixed_size_array = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return fixed_size_array.cast(pa.binary())


def _compute_digests(messages: pa.Array) -> np.ndarray:
    """Return one digest per message. Duplicate messages within the batch are hashed only once."""
    encoded = messages.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    return keccak.keccak_digests(encoded.dictionary)[encoded.indices.to_numpy()]


def _digests_to_hex(digests: np.ndarray, valid_mask: pa.Array) -> pa.Array:
    hex_chars = np.empty((len(digests), 66), np.uint8)
    hex_chars[:, :2] = list(b"0x")
    hex_chars[:, 2:] = np.frombuffer(binascii.hexlify(digests), np.uint8).reshape(
        -1, 64
    )
    return pc.if_else(valid_mask, _to_binary_array(hex_chars).cast(pa.string()), None)


def _keccak_batch(messages: pa.Array) -> pa.Array:
    return _digests_to_hex(_compute_digests(messages), messages.is_valid())


def _fold_labels_batch(names: pa.Array) -> pa.Array:
    labels = pc.split_pattern(pc.ascii_lower(names.fill_null("")), ".")
    label_hashes = _compute_digests(labels.values)
    offsets = labels.offsets.to_numpy()
    nodes = np.zeros((len(names), 32), np.uint8)
    active_rows = np.arange(len(names))
    label_idx = offsets[1:] - 1
    while len(active_rows):
        nodes[active_rows] = _compute_digests(
            _to_binary_array(np.hstack([nodes[active_rows], label_hashes[label_idx]]))
        )
        has_more = label_idx > offsets[active_rows]
        active_rows = active_rows[has_more]
        label_idx = label_idx[has_more] - 1
    return _digests_to_hex(nodes, names.is_valid())


_keccak_udf = make_arrow_udf(_keccak_batch, StringType())
_namehash_udf = make_arrow_udf(_fold_labels_batch, StringType())
