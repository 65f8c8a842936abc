"""Tests that hash packing is lossless and preserves sort order. All values are synthetic."""

import random
from itertools import product

from nameloom.functions.packing import packed, unpack_columns
from tests.support.compare import rows_of


def spellings(num_digits: int) -> list[str]:
    """Return sorted valid hex strings and adjacent variants that are truncated, too long or have invalid characters."""
    rng = random.Random(num_digits)
    hex_values = [
        "0" * num_digits,
        "f" * num_digits,
        "59" + "f" * (num_digits - 2),
        "5a" + "0" * (num_digits - 2),
    ]
    hex_values += [rng.randbytes(num_digits // 2).hex()]
    suffixes = [
        "",
        "\0",
        "\n",
        "/",
        "0",
        "9",
        "9z",
        ":",
        "A",
        "`",
        "a",
        "f",
        "f/",
        "g",
        "é",
        "0" * 70,
    ]
    prefix_lengths = (0, 1, 2, 3, 4, 5, num_digits, num_digits + 1, num_digits + 2)
    variants = {
        f"0x{value}"[:length] + suffix
        for value, length, suffix in product(hex_values, prefix_lengths, suffixes)
    }
    return sorted(
        variants | {f"0x{value.upper()}" for value in hex_values} | set(hex_values)
    )


def test_packing_round_trips_arbitrary_strings(spark):
    values = [None, *spellings(64), *spellings(40)]
    rows = [
        (row_id, value, value, value, [value, None] if value else None)
        for row_id, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, "id int, node string, addr string, data string, topics array<string>"
    )
    packed_df = packed(df, "addr", "data")
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "int",
        "binary",
        "binary",
        "binary",
        "array<binary>",
    ]
    assert unpack_columns(packed_df).collect() == df.collect()
    struct_expr = "if(id % 2 = 0, struct(id, node), NULL) AS event"
    assert (
        unpack_columns(packed_df.selectExpr(struct_expr)).collect()
        == df.selectExpr(struct_expr).collect()
    )


def test_packed_hashes_and_addresses_preserve_string_sort_order(spark):
    for column, num_digits in (("node", 64), ("addr", 40)):
        values = [None, *spellings(num_digits)]
        packed_df = packed(
            spark.createDataFrame(enumerate(values), f"id int, {column} string"), column
        )
        assert [row.id for row in packed_df.orderBy(column).collect()] == list(
            range(len(values))
        )
        assert rows_of(packed_df.selectExpr(f"min(length({column}))")) == [
            (num_digits // 2 + 1,)
        ]
