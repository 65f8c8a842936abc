"""Contract ABI decoders implemented in native Spark SQL.

Every function takes and returns SQL expression strings, so a decoder for dozens of fields is
parsed in one call and runs inside the JVM. A *payload* is ``0x``-prefixed lowercase hex, and a *word* is
64 hex digits without the prefix. Offsets and lengths come from untrusted data: decoders return null for
truncated or out-of-bounds values and never raise.

Words are fixed-width, so their lexicographic order matches their numeric order. Range checks rely on
this to run before any cast that could overflow.
"""

from __future__ import annotations

WORD_BYTES = 32


def span(payload: str, offset: str | int, size: str | int) -> str:
    """Extract the hex digits of ``size`` bytes starting at byte ``offset``."""
    # Slice as binary for random access; slicing a string would scan from the start.
    digits = f"cast(substring(cast({payload} AS binary), 3 + 2 * ({offset}), 2 * ({size})) AS string)"
    return f"if(2 + 2 * ({offset} + {size}) <= octet_length({payload}), {digits}, NULL)"


def word_at(payload: str, offset: str | int) -> str:
    """Extract the word at byte ``offset``."""
    return span(payload, offset, WORD_BYTES)


def add_hex_prefix(digits: str) -> str:
    """Prefix hex digits with ``0x``."""
    return f"concat('0x', {digits})"


def to_hex_digits(value: str) -> str:
    """Encode bytes or a number as lowercase hex. Avoids ``lower``, whose tables take seconds to load per executor."""
    return f"translate(hex({value}), 'ABCDEF', 'abcdef')"


def address(word: str) -> str:
    """Decode the address in the last 20 bytes of a word or topic."""
    return add_hex_prefix(f"cast(substring(cast({word} AS binary), -40) AS string)")


def decode_boolean(word: str) -> str:
    """Decode the word as a boolean: true if its last byte is 1."""
    return f"endswith({word}, '01')"


def fits_long(word: str) -> str:
    """Check whether the word, as an unsigned integer, is below 2^63."""
    return f"{word} < {_word_literal(2**63)}"


def fits_decimal(word: str) -> str:
    """Check whether the word, as an unsigned integer, is below 10^38."""
    return f"{word} < {_word_literal(10**38)}"


def decode_long(word: str) -> str:
    """Decode the word as a bigint, or null if it is 2^63 or greater."""
    return f"if({fits_long(word)}, cast(conv(substring({word}, 49), 16, 10) AS bigint), NULL)"


def decode_decimal(word: str) -> str:
    """Decode the word as an exact decimal(38,0) from two 64-bit halves, or null if it is 10^38 or greater."""
    high, low = (
        f"cast(conv(substring({word}, {pos}, 16), 16, 10) AS decimal(20,0))"
        for pos in (33, 49)
    )
    return f"if({fits_decimal(word)}, {high} * {2**64} + {low}, NULL)"


def dynamic_data_at(payload: str, offset: str | int, item_bytes: str | int = 1) -> str:
    """Extract length-prefixed data at byte ``offset`` as hex. The length word counts items of ``item_bytes`` bytes."""
    size = f"{item_bytes} * {_decode_offset_or_length(word_at(payload, offset))}"
    return _let("_size", size, span(payload, f"{offset} + {WORD_BYTES}", "_size"))


def content(payload: str, pointer: str, item_bytes: str | int = 1) -> str:
    """Extract the hex digits of the string, bytes or array referenced by the offset word ``pointer``."""
    return _let(
        "_offset",
        _decode_offset_or_length(pointer),
        dynamic_data_at(payload, "_offset", item_bytes),
    )


def text(digits: str) -> str:
    """Decode hex digits as UTF-8, replacing each maximal invalid sequence with U+FFFD."""
    return f"make_valid_utf8(cast(unhex({digits}) AS string))"


def strip_nuls(string: str) -> str:
    """Remove NUL characters from a string."""
    return f"replace({string}, chr(0), '')"


def words(digits: str) -> str:
    """Split hex digits into an array of words."""
    return f"regexp_extract_all({digits}, '.{{64}}', 0)"


def _word_literal(number: int) -> str:
    return f"'{number:064x}'"


def _decode_offset_or_length(word: str) -> str:
    """Decode an offset or length. Null and oversized values become 2^32 - 1, which is out of bounds for any payload."""
    return f"cast(conv(substring(least({word}, {_word_literal(2**32 - 1)}), 57), 16, 10) AS bigint)"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once.

    Inlining the value instead would make the generated method of a wide decoder too large to JIT-compile.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
