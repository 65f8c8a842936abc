"""Decode content hashes into a storage network and a human-readable pointer.

A content hash starts with a codec, encoded as a little-endian base-128 varint. Decoding uses native SQL except
for base32 and base58, which Spark lacks. Only pointers that need those encodings are sent to a Python UDF.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nameloom.functions import abi
from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.functions.sqltext import literal

register_pickle_by_value(__name__)


class StorageNetwork(NamedTuple):
    """A storage network and the text format of its pointers."""

    content_type: str
    encoding: str
    prefix: str = ""
    suffix: str = ""


# Storage networks keyed by codec. The encoding applies to the bytes after the codec.
NETWORKS_BY_CODEC = {
    0xE3: StorageNetwork("ipfs", "hex", prefix="1220"),
    0xE4: StorageNetwork("swarm", "hex"),
    0xE5: StorageNetwork("skynet", "base64url"),
    0x172: StorageNetwork("ipns", "base58", prefix="k51q"),
    0x1B8: StorageNetwork("arweave", "base64url"),
    0x1BC: StorageNetwork("onion", "printable"),
    0x1BD: StorageNetwork("onion3", "base32", suffix=".onion"),
}
# A bare content identifier (CID) starts with these bytes instead of a codec, and is encoded in full.
BARE_CID_PREFIX = "011220"
BARE_CID_NETWORK = StorageNetwork("ipfs", "base32", prefix="ba")

_BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Match up to eight bytes with the continuation bit set, followed by a final byte.
_VARINT = "regexp_extract(raw_contenthash, '^(?:[89a-f].){0,8}..', 0)"
_CODEC = """
    aggregate(
        reverse(regexp_extract_all(_varint, '..', 0)),
        0L,
        (value, digits) -> value * 128 + cast(conv(digits, 16, 10) AS int) % 128
    )"""
_NATIVELY_ENCODED = r"""
    CASE _network.encoding
        WHEN 'hex' THEN _pointer
        WHEN 'base64url' THEN translate(base64(unhex(_pointer)), '+/=\r\n', '-_')
        WHEN 'printable' THEN regexp_replace(decode(unhex(_pointer), 'ISO-8859-1'), '[^ -~]', '')
    END"""


def with_content_pointer(records: DataFrame, hash_col: str = "hash") -> DataFrame:
    """Add ``raw_contenthash``, ``decoded_contenthash`` and ``content_type`` from a ``0x``-prefixed hex column.

    All three are null for a null or empty hash. An unknown codec gets the type ``unknown_<codec>`` and
    its hash is returned unchanged.
    """
    is_bare_cid = f"raw_contenthash LIKE '{BARE_CID_PREFIX}_%'"
    map_entries = ", ".join(
        f"{codec}L, {_network_struct_sql(network)}"
        for codec, network in NETWORKS_BY_CODEC.items()
    )
    parsed = (
        records.selectExpr(
            "*", f"nullif(substring({hash_col}, 3), '') AS raw_contenthash"
        )
        .selectExpr("*", f"{_VARINT} AS _varint")
        .selectExpr("*", f"{_CODEC} AS _codec")
        .selectExpr(
            "*",
            f"if({is_bare_cid}, {_network_struct_sql(BARE_CID_NETWORK)}, map({map_entries})[_codec]) AS _network",
            f"substring(raw_contenthash, if({is_bare_cid}, 1, length(_varint) + 1)) AS _pointer",
        )
    )
    # Pass null to the UDF for all other rows. Splitting the DataFrame instead would compute ``records`` twice.
    udf_input = F.expr(
        "if(_network.encoding IN ('base32', 'base58'), unhex(_pointer), NULL)"
    )
    udf_result = _encode(F.expr("_network.encoding = 'base58'"), udf_input)
    encoded = parsed.withColumn(
        "_encoded", F.coalesce(udf_result, F.expr(_NATIVELY_ENCODED))
    )
    formatted_pointer = "concat(_network.prefix, _encoded, _network.suffix)"
    unknown_type = f"concat('unknown_', {abi.to_hex_digits('_codec')})"
    return encoded.selectExpr(
        *records.columns,
        "raw_contenthash",
        f"coalesce({formatted_pointer}, concat('0x', raw_contenthash)) AS decoded_contenthash",
        f"coalesce(_network.content_type, {unknown_type}) AS content_type",
    )


def _network_struct_sql(network: StorageNetwork) -> str:
    return f"struct({', '.join(f'{literal(value)} AS {name}' for name, value in network._asdict().items())})"


def _encode_base32(data: bytes) -> str:
    return base64.b32encode(data).decode().rstrip("=").lower()


def _encode_base58(data: bytes) -> str:
    """Encode bytes as base58 using divide and conquer on powers of 58, which stays fast for long pointers."""
    chunks, powers = [int.from_bytes(data, "big")], [58]
    while 2 * (powers[-1].bit_length() - 1) < 8 * len(data):
        powers.append(powers[-1] ** 2)
    for power in reversed(powers):
        chunks = [half for chunk in chunks for half in divmod(chunk, power)]
    return "".join(_BASE58_ALPHABET[digit] for digit in chunks).lstrip(
        _BASE58_ALPHABET[0]
    )


def _encode_batch(in_base58: pa.Array, pointers: pa.Array) -> pa.Array:
    valid_mask = pointers.is_valid()
    pairs = zip(
        in_base58.filter(valid_mask).to_pylist(),
        pointers.filter(valid_mask).to_pylist(),
    )
    encoded = pa.array(
        [
            _encode_base58(data) if is_base58 else _encode_base32(data)
            for is_base58, data in pairs
        ],
        pa.string(),
    )
    return pc.replace_with_mask(
        pa.nulls(len(pointers), pa.string()), valid_mask, encoded
    )


_encode = make_arrow_udf(_encode_batch, StringType())
