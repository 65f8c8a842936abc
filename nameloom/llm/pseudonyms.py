"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes its format's validation is replaced with another valid value of that format, chosen by a keyed
permutation. Equal values map to the same pseudonym in every document regardless of punctuation, and distinct values
of a format map to distinct pseudonyms. There is no lookup table, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.llm.feistel import FeistelCipher
from nameloom.llm.frames import isolate_columns, restore
from nameloom.llm.words import iter_texts

register_pickle_by_value(__name__)

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTHS, 1)
    for spelling in (name, name[:3])
}
# IPv4 octet ranges, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# IPv6 hextet ranges, keyed by number of significant digits.
_HEXTET_RANGES = {
    num_digits: range(16 ** (num_digits - 1), 16**num_digits)
    for num_digits in range(1, 5)
}
# Country codes, keyed by IBAN length. Unlisted countries may have any length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_LENGTHS = {
    country: length
    for length, countries in _IBAN_COUNTRIES.items()
    for country in countries.split()
}
# Calling codes, keyed by typical phone number length including the code. Unlisted codes default to 12 digits.
_PHONE_LENGTHS = {
    10: ("45", "47", "65"),
    11: (
        "1",
        "7",
        "27",
        "31",
        "32",
        "33",
        "34",
        "36",
        "40",
        "41",
        "46",
        "48",
        "51",
        "56",
        "61",
        "66",
        "84",
    ),
    13: ("55", "86"),
}
# Code point ranges of accented Latin, Greek and Cyrillic letters. Email letters are permuted within their own range.
_LETTER_RANGES = (
    *((0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x17F), (0x180, 0x24F), (0x1E00, 0x1EFF)),
    *((0x386, 0x3CE), (0x400, 0x44F), (0x450, 0x4FF)),
)
# Valid area, group and serial numbers of a US Social Security number.
_SSN_RANGES = ((*range(1, 666), *range(667, 900)), range(1, 100), range(1, 10_000))
# Valid area code, exchange and line numbers in the North American Numbering Plan.
_PHONE_RANGES = (range(200, 1000), range(200, 1000), range(10_000))

_RESULT_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def pseudonymize(
    documents: DataFrame, key: bytes, text: str = "text", reveal: bool = False
) -> DataFrame:
    """Replace PII in the ``text`` column and add a ``pseudonyms`` column of (kind, start, end) spans.

    Supported kinds are email, iban, card, ssn, ipv6, ipv4, date (1900 to 2099) and phone. Offsets are zero-based code
    point positions in the output text. Setting ``reveal`` with the same key restores the original values, although
    dates may be formatted differently. Ambiguous slash-separated dates are parsed month first.

    Matches that fail validation are left unchanged, as is all other text. Null texts stay null, and null or empty
    texts have no pseudonyms. Texts are scanned in full regardless of length. When values of the same kind overlap, the
    first takes precedence. Duplicate rows are preserved, and empty input gives empty output. An existing ``pseudonyms``
    column is overwritten; all other columns are preserved.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    cipher = FeistelCipher(key, inverse=reveal)
    pseudonymize_udf = make_arrow_udf(
        lambda texts: _pseudonymize_batch(texts, cipher), _RESULT_SCHEMA
    )
    pseudonymized_df = isolate_columns(documents, text=text).withColumn(
        "replaced", pseudonymize_udf("text")
    )
    return restore(
        pseudonymized_df,
        documents,
        {text: "replaced.text", "pseudonyms": "replaced.spans"},
    )


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, end) span of each pseudonym."""
    if not _PII_PREFILTER_PATTERN.search(text):
        return text, []
    replacements = []
    replaced_mask = bytearray(len(text))
    for kind, pattern, permute in _PII_FORMATS:
        for match in _candidates(pattern, text):
            start, end = match.span()
            if not any(replaced_mask[start:end]) and (
                pseudonym := permute(match, cipher)
            ):
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(replacements):
        parts += text[cursor:start], pseudonym
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        cursor = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join(parts) + text[cursor:], spans


def _candidates(pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Yield all matches, including overlapping ones, from left to right and longest first at each start position."""
    start = -1
    while longest := pattern.search(text, start + 1):
        start = longest.start()
        yield longest
        for boundary in reversed(
            list(_TOKEN_END_PATTERN.finditer(text, start + 1, longest.end()))
        ):
            if boundary.end() < longest.end() and (
                shorter := pattern.fullmatch(text, start, boundary.end())
            ):
                yield shorter


def _pseudonymize_batch(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    results = (
        pseudonymize_text(text, cipher) if is_not_null else (None, [])
        for text, is_not_null in zip(iter_texts(texts), texts.is_valid().to_pylist())
    )
    return pa.array(
        results,
        pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]),
        size=len(texts),
    )


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, preserving the TLD. Addresses that share a domain still share one afterwards."""
    local_part, domain, tld = match.groups()
    new_domain = _permute_text(domain, cipher, "mail domain")
    plaintext_domain = f"{new_domain if cipher.inverse else domain}.{tld}".lower()
    return f"{_permute_text(local_part, cipher, f'mailbox at {plaintext_domain}')}@{new_domain}.{tld}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country, check_digits, account = match.groups()
    length = len(match[0].replace(" ", ""))
    if (
        length < 15
        or length != _IBAN_LENGTHS.get(country, length)
        or check_digits != _iban_check_digits(country, account)
    ):
        return None
    account = _permute_text(account, cipher, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number) * 100 % 97:02}"


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving its one- or two-digit issuer prefix and recomputing the Luhn digit."""
    number = match[0]
    if not (issuer := re.match("2[2-7]|[3-6]", number)) or number[-1] != _luhn_digit(
        number[:-1]
    ):
        return None
    payload = issuer[0] + _permute_text(
        number[issuer.end() : -1], cipher, f"card {issuer[0]}"
    )
    return payload + _luhn_digit(payload)


def _luhn_digit(payload: str) -> str:
    reversed_digits = [int(char) for char in reversed(payload) if char in digits]
    return str(
        -(
            sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
            + sum(reversed_digits[1::2])
        )
        % 10
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    return _permute_numbers(match, _SSN_RANGES, cipher, "ssn")


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    return _permute_numbers(
        match,
        [_OCTET_RANGES[len(str(int(octet)))] for octet in match.groups()],
        cipher,
        "ipv4",
    )


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving all-zero hextets and the first, which marks it as public or local."""
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    prefix, rest = match[0][:4], match[0][4:]
    if not (hextets := _SIGNIFICANT_HEX_PATTERN.findall(rest)):
        return None
    ranges = [_HEXTET_RANGES[len(hextet)] for hextet in hextets]
    permuted = iter(
        cipher.symbols(
            [int(hextet, 16) for hextet in hextets], ranges, f"ipv6 {prefix.lower()}"
        )
    )
    return prefix + _SIGNIFICANT_HEX_PATTERN.sub(
        lambda _: format(next(permuted), "X" if match[0].isupper() else "x"), rest
    )


def _pseudonymize_north_american_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    return _permute_numbers(match, _PHONE_RANGES, cipher, "phone +1")


def _pseudonymize_international_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    """Pseudonymize an international phone number, preserving the first two digits, which identify the region.

    A match is rejected if it continues past the digit group that reaches the region's typical number length.
    """
    prefix, number = match.groups()
    region_code = re.sub(r"\D", "", prefix)[:2]
    groups = re.findall(r"\d+", number)
    typical_length = next(
        (
            length
            for length, codes in _PHONE_LENGTHS.items()
            if region_code.startswith(codes)
        ),
        12,
    )
    if len("".join([region_code, *groups[:-1]])) >= typical_length:
        return None
    return prefix + _permute_text(number, cipher, f"phone {region_code}")


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date, preserving its format. A given date maps to the same new date in every format.

    Days 1 to 12 could be mistaken for months, so they are permuted separately from the other days. This ensures that
    a pseudonym is parsed with the same day/month order as the original.
    """
    year, month, day = match.group("year", "month", "day")
    try:
        new_date = original_date = date(
            int(year), _MONTH_NUMBERS.get(month) or int(month), int(day)
        )
    except ValueError:
        return None
    while new_date is original_date or (new_date.day > 12) != (original_date.day > 12):
        new_date = date.fromordinal(
            *cipher.symbols([new_date.toordinal()], [_DATE_ORDINALS], "date")
        )
    if month.isdigit():
        width = min(len(month), len(day))
        month = f"{new_date.month:0{width}}"
    else:
        width = 2 if day.startswith("0") else 1
        month = _MONTHS[new_date.month - 1][: None if month in _MONTHS else 3]
    return _replace_groups(
        match,
        [
            ("year", str(new_date.year)),
            ("month", month),
            ("day", f"{new_date.day:0{width}}"),
        ],
    )


def _permute_text(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute the letters and digits as a single value, preserving case and all other characters."""
    symbols = [symbol.lower() for symbol in _ALPHANUMERIC_PATTERN.findall(text)]
    permuted = iter(
        cipher.symbols(symbols, [_ALPHABETS[symbol] for symbol in symbols], tweak)
    )
    return _ALPHANUMERIC_PATTERN.sub(
        lambda match: next(permuted).upper() if match[0].isupper() else next(permuted),
        text,
    )


def _permute_numbers(
    match: re.Match, ranges: Iterable, cipher: FeistelCipher, tweak: str
) -> str | None:
    """Permute the match's numeric groups as a single value, or return None if any is out of range."""
    numbers, ranges = [int(group) for group in match.groups()], list(ranges)
    if not all(number in valid_range for number, valid_range in zip(numbers, ranges)):
        return None
    permuted = enumerate(cipher.symbols(numbers, ranges, tweak), 1)
    return _replace_groups(
        match,
        [(group, str(number).zfill(len(match[group]))) for group, number in permuted],
    )


def _replace_groups(match: re.Match, replacements: list[tuple[int | str, str]]) -> str:
    text, offset = match[0], match.start()
    for group, replacement in sorted(
        replacements, key=lambda entry: -match.start(entry[0])
    ):
        text = (
            text[: match.start(group) - offset]
            + replacement
            + text[match.end(group) - offset :]
        )
    return text


def _compile_with_boundaries(
    pattern: str, lookahead: str = r"(?!\w|\.\d)"
) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a word or a longer dotted number."""
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{pattern}){lookahead}", re.ASCII)


def _lowercase_letters(first: int, last: int) -> str:
    """Return the lowercase letters in an inclusive code point range that round-trip through uppercase."""
    return "".join(
        char
        for char in map(chr, range(first, last + 1))
        if char.upper() != char == char.upper().lower()
    )


_ALPHABETS = {
    symbol: alphabet
    for alphabet in (
        digits,
        ascii_lowercase,
        *(_lowercase_letters(*letter_range) for letter_range in _LETTER_RANGES),
    )
    for symbol in alphabet
}
_ALPHANUMERIC_PATTERN = re.compile(
    f"[{''.join(symbol + symbol.upper() for symbol in _ALPHABETS)}]"
)
_PII_PREFILTER_PATTERN = re.compile("[0-9@]")
_TOKEN_END_PATTERN = re.compile(r"(?<=\w)(?!\w|\.\d)", re.ASCII)
_SIGNIFICANT_HEX_PATTERN = re.compile("[1-9A-Fa-f][0-9A-Fa-f]*")
# Non-ASCII letters and combining marks allowed in an email address.
_ACCENTED_CHAR_RANGES = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in (*_LETTER_RANGES, (0x300, 0x36F))
)
_EMAIL_PATTERN = (
    rf"(?<![\w{_ACCENTED_CHAR_RANGES}])([\w{_ACCENTED_CHAR_RANGES}][\w{_ACCENTED_CHAR_RANGES}.%+'-]{{0,63}}+)"
    rf"@([A-Za-z0-9{_ACCENTED_CHAR_RANGES}][A-Za-z0-9{_ACCENTED_CHAR_RANGES}.-]{{0,252}})\.([A-Za-z]{{2,24}})\b"
)
_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTH_NUMBERS)})"

# Listed in priority order: when matches of two formats overlap, the earlier format takes precedence.
_PII_FORMATS: tuple[
    tuple[str, re.Pattern, Callable[[re.Match, FeistelCipher], str | None]], ...
] = (
    ("email", re.compile(_EMAIL_PATTERN, re.ASCII), _pseudonymize_email),
    (
        "iban",
        _compile_with_boundaries(
            r"([A-Z]{2})(\d\d)([A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    (
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}|\d{4}([ -])\d{6}\2\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    ("ssn", _compile_with_boundaries(r"(\d{3})-(\d\d)-(\d{4})"), _pseudonymize_ssn),
    (
        "ipv6",
        _compile_with_boundaries(
            r"(?i:(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?::[0-9a-f]{0,4}){2,7})"
        ),
        _pseudonymize_ipv6,
    ),
    (
        "ipv4",
        _compile_with_boundaries(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"),
        _pseudonymize_ipv4,
    ),
    (
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}(?P<mark>[-/]){_MONTH}(?P=mark){_DAY}", r"(?:\b|(?=T\d))"
        ),
        _pseudonymize_date,
    ),
    ("date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymize_date),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY}(?P<mark>[-./]){_MONTH}(?P=mark){_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "phone",
        _compile_with_boundaries(r"\+1[ .-]?\(?(\d{3})\)?[ .-]?(\d{3})[ .-]?(\d{4})"),
        _pseudonymize_north_american_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"(\+[1-9][ (.-]{0,2}\d(?: ?\(0\))?+)((?:[ ().-]{0,2}\d){6,13})"
        ),
        _pseudonymize_international_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"(?:\((?=\d{3}\)))?(\d{3})(?:\) ?|[ .-])(\d{3})[ .-](\d{4})"
        ),
        _pseudonymize_north_american_phone,
    ),
)
