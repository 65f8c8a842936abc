"""Pack hex strings into binary to reduce shuffle size.

Logs consist mostly of hex digits, which Spark's shuffle codec cannot compress; packing halves their size. Every string
round-trips losslessly, even if malformed. Packing hashes and addresses also preserves equality and sort order, so
an operator that only uses a column as a grouping, join or sort key gives the same result on its packed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from nameloom.functions.sqltext import quote_identifier

HASH_COLUMNS = (
    "block_hash",
    "transaction_hash",
    "topics",
    "node",
    "parent_node",
    "labelhash",
    "indexed_key",
)
ADDRESS_COLUMNS = ("addr", "new_address", "owner", "resolver")
# Number of hex digits in a well-formed value. Payloads are variable-length, and packing does not preserve their order.
_HEX_DIGITS_BY_COLUMN = {
    **dict.fromkeys(HASH_COLUMNS, 64),
    **dict.fromkeys(ADDRESS_COLUMNS, 40),
    "data": None,
}


def packed(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack the hex strings in ``HASH_COLUMNS`` and ``extra_columns`` into binary, ignoring missing columns."""

    def pack_column(name: str, data_type: DataType) -> str:
        value = quote_identifier(name)
        if name in (*HASH_COLUMNS, *extra_columns):
            if data_type == StringType():
                return _pack(value, _HEX_DIGITS_BY_COLUMN[name])
            if (
                isinstance(data_type, ArrayType)
                and data_type.elementType == StringType()
            ):
                return f"transform({value}, item -> {_pack('item', _HEX_DIGITS_BY_COLUMN[name])})"
        return value

    return df.selectExpr(
        *(
            f"{pack_column(f.name, f.dataType)} AS {quote_identifier(f.name)}"
            for f in df.schema
        )
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Convert all packed columns and struct fields, identified by name and type, back to strings."""
    return df.selectExpr(
        *(
            f"{unpacked_column_sql(df, name)} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def unpacked_column_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression that selects a column, unpacking it if necessary."""
    return _unpack_field(quote_identifier(name), name, df.schema[name].dataType)


def _unpack_field(value: str, name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_refs = {
            field.name: f"{value}.{quote_identifier(field.name)}" for field in data_type
        }
        field_exprs = {
            field.name: _unpack_field(
                field_refs[field.name], field.name, field.dataType
            )
            for field in data_type
        }
        struct_args = ", ".join(
            f"{sql} AS {quote_identifier(field)}" for field, sql in field_exprs.items()
        )
        return (
            value
            if field_exprs == field_refs
            else f"if({value} IS NULL, NULL, struct({struct_args}))"
        )
    if name in _HEX_DIGITS_BY_COLUMN and data_type == BinaryType():
        return _unpack(value, _HEX_DIGITS_BY_COLUMN[name])
    if (
        name in _HEX_DIGITS_BY_COLUMN
        and isinstance(data_type, ArrayType)
        and data_type.elementType == BinaryType()
    ):
        return f"transform({value}, item -> {_unpack('item', _HEX_DIGITS_BY_COLUMN[name])})"
    return value


def _pack(text: str, num_digits: int | None) -> str:
    """Build SQL that packs a hex string. A well-formed value becomes its decoded bytes followed by tag byte 1.

    A malformed value becomes the bytes of an adjacent well-formed value in sort order, then tag 0 if it sorts before
    that neighbor or 2 if after, then the original string. Payloads have no neighbor bytes and put the tag first.
    """
    unprefixed = f"string(substring(binary({text}), 3))"
    raw_bytes = f"binary({text})"
    # ``unhex`` returns null for non-hex input but accepts uppercase digits, so case is checked separately.
    has_valid_length = (
        f"octet_length({text}) % 2 = 0"
        if num_digits is None
        else f"octet_length({text}) = {num_digits + 2}"
    )
    decoded = f"if({has_valid_length} AND startswith({text}, '0x') AND lower({text}) = {text}, unhex({unprefixed}), NULL)"
    if num_digits is None:
        return f"coalesce(concat(X'01', {decoded}), concat(X'00', {raw_bytes}))"

    def build_neighbor_key(leading_digits: str, pad_char: str, tag: int) -> str:
        return f"concat(unhex(rpad({leading_digits}, {num_digits}, '{pad_char}')), X'0{tag}')"

    sorts_after = f"length(_start) = {num_digits} OR {text} > concat('0x', _start, 'f')"
    before_key = build_neighbor_key(
        f"concat(_start, if({text} > concat('0x', _start, '9'), 'a', ''))", "0", 0
    )
    valid_prefix = f"regexp_extract({text}, '^0x([0-9a-f]{{0,{num_digits}}})')"
    # The lambda keeps this rare case out of codegen; otherwise the generated code would be too large to JIT-compile.
    sort_key = f"transform(array({valid_prefix}), _start -> if({sorts_after}, {build_neighbor_key('_start', 'f', 2)}, {before_key}))[0]"
    return f"if({text} IS NULL, NULL, coalesce(concat({decoded}, X'01'), concat({sort_key}, {raw_bytes})))"


def _unpack(value: str, num_digits: int | None) -> str:
    # ``lower`` is slow to initialize, but many times faster than ``translate`` afterwards.
    if num_digits is None:
        body = f"substring({value}, 2)"
        return f"if(substring({value}, 1, 1) = X'01', concat('0x', lower(hex({body}))), string({body}))"
    num_bytes = num_digits // 2
    hex_string = f"concat('0x', lower(hex(substring({value}, 1, {num_bytes}))))"
    raw_bytes = f"substring({value}, {num_bytes + 2})"
    return f"if(octet_length({value}) = {num_bytes + 1} AND substring({value}, -1) = X'01', {hex_string}, string({raw_bytes}))"
