"""Normalize and validate names using Unicode rules, so equivalent spellings hash to the same node.

The mapping applies the case and compatibility folding that underlies UTS #46. Emoji sequences follow the
UTS #51 grammar, script and digit mixing follows the UTS #39 "highly restrictive" level, and right-to-left
labels follow RFC 5893. All rules derive from Unicode character properties, so a client that uses curated
lists may reject rare names that pass here; ``name_lists`` validates against such lists.

Spark lacks compatibility folding and exposes few character properties, so a Python UDF provides them. The
validation rules themselves are Spark SQL predicates evaluated on each label.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nameloom.functions.hashing import name_node
from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.functions.sqltext import case_when, literal

register_pickle_by_value(__name__)

# Invisible characters to strip. Those that affect how adjacent characters render are kept, then rejected outside emoji.
_IGNORED = regex.compile(
    r"(?![\p{Join_Control}\p{Bidi_Control}\U000e0000-\U000e007f\p{Cn}])\p{Default_Ignorable_Code_Point}"
)
# Preserve sharp s and final sigma, and map apostrophes and dashes to one canonical form each.
_CASE_FOLD_OVERRIDES = {
    "ß": "ß",
    "ẞ": "ß",
    "ς": "ς",
    "'": "’",
    **dict.fromkeys("‐‑‒–—―−", "-"),
}

_PICTOGRAPH = r"(?:\p{Emoji_Modifier_Base}\p{Emoji_Modifier}|(?=\p{Emoji})\p{Extended_Pictographic})"
_EMOJI = regex.compile(
    r"[0-9#*]\u20e3|\p{Regional_Indicator}{2}|\U0001f3f4[\U000e0020-\U000e007e]+\U000e007f"
    rf"|{_PICTOGRAPH}(?:\u200d{_PICTOGRAPH})*"
)
# Replaces each emoji sequence during validation. It is an ignored character, so it never occurs in a mapped name.
_EMOJI_PLACEHOLDER = "\u2064"

# Script combinations allowed within one label. Other scripts cannot be mixed.
_ALLOWED_SCRIPT_SETS = (
    "'LATIN', 'HAN', 'HIRAGANA', 'KATAKANA'",
    "'LATIN', 'HAN', 'HANGUL'",
    "'LATIN', 'HAN', 'BOPOMOFO'",
)
_SCRIPTS = """
    array_except(
        transform(
            array_distinct(regexp_extract_all(label, '(?s).', 0)),
            letter -> reflect('java.lang.Character$UnicodeScript', 'of', ascii(letter))
        ),
        array('COMMON', 'INHERITED')
    )"""
_HAS_INVALID_SCRIPT_MIX = " AND ".join(
    f"size(array_except(scripts, array({script_set}))) > 0"
    for script_set in _ALLOWED_SCRIPT_SETS
)
# One-letter bidi class codes: left-to-right, right-to-left, European number, Arabic number and nonspacing mark.
_BIDI_CLASS_CODES = {"L": "L", "R": "R", "AL": "R", "EN": "E", "AN": "A", "NSM": "M"}
# Cyrillic and Greek homoglyphs of Latin letters, in that order.
_LATIN_CONFUSABLES = "аеорсухѕіјһӏԁԛԝ" + "αινορυ"
# Apostrophe, fraction slash and middle dot. These cannot start or end a label, or appear consecutively.
_INNER_PUNCTUATION = "[’⁄・]"


def _any_label_matches(pattern: str, form: str = "outline") -> str:
    return (
        f"exists(split(_mapped.{form}, '[.]'), label -> label RLIKE {literal(pattern)})"
    )


# Maps each problem code to the SQL predicate that detects it. The first match is reported.
VALIDATION_RULES = {
    "empty_label": _any_label_matches(r"\A\z"),
    "disallowed_character": _any_label_matches(
        rf"(?!{_INNER_PUNCTUATION})[^\p{{L}}\p{{Mn}}\p{{Mc}}\p{{Nd}}\p{{Sc}}{_EMOJI_PLACEHOLDER}_-]"
    ),
    "misplaced_underscore": _any_label_matches("[^_]_"),
    "reserved_hyphens": _any_label_matches(r"\A\p{ASCII}{2}--\p{ASCII}*\z"),
    "misplaced_punctuation": _any_label_matches(
        rf"\A{_INNER_PUNCTUATION}|{_INNER_PUNCTUATION}{{2}}|{_INNER_PUNCTUATION}\z"
    ),
    "misplaced_mark": _any_label_matches(rf"(?:\A|{_EMOJI_PLACEHOLDER})\p{{M}}"),
    "stacked_marks": _any_label_matches(r"(\p{Mn})\1|\p{Mn}{5}"),
    "mixed_scripts": f"""
        octet_length(_mapped.outline) > length(_mapped.outline) AND exists(
            transform(split(_mapped.outline, '[.]'), label -> {_SCRIPTS}),
            scripts -> size(scripts) > 1 AND {_HAS_INVALID_SCRIPT_MIX}
        )""",
    "mixed_digits": _any_label_matches(r"(.)(?!\1).", "zeros"),
    "mixed_directions": _any_label_matches("^(?=.*R)(?!R[^L]*[REA]M*+$)", "directions"),
    "confusable": _any_label_matches(
        rf"\A\P{{L}}*+[{_LATIN_CONFUSABLES}][{_LATIN_CONFUSABLES}\P{{L}}]*+\z"
    ),
}


def normalize(names: DataFrame) -> DataFrame:
    """Add ``normalized_name`` and ``node`` for each non-null ``name``, or ``problem`` if it is invalid.

    ``node_changed`` flags valid names whose node differs from the one given by ASCII lowercasing alone.
    """
    return (
        names.withColumn("_mapped", _map_names("name"))
        .withColumn(
            "problem",
            F.expr(
                case_when(
                    {
                        rule: literal(problem)
                        for problem, rule in VALIDATION_RULES.items()
                    }
                )
            ),
        )
        .withColumn(
            "normalized_name", F.expr("if(problem IS NULL, _mapped.text, NULL)")
        )
        .withColumns(
            {"node": name_node("normalized_name"), "_plain_node": name_node("name")}
        )
        .selectExpr(
            *names.columns,
            "normalized_name",
            "node",
            "node != _plain_node AS node_changed",
            "problem",
        )
    )


def _fold(char: str) -> str:
    folded = unicodedata.normalize(
        "NFKC", unicodedata.normalize("NFKC", char).casefold()
    )
    # Skip folding if it would produce a dot, which would split the label.
    return _CASE_FOLD_OVERRIDES.get(char, char if "." in folded else folded)


def _map_name(name: str) -> tuple[str, ...]:
    """Return the name in each of the ``_FORMS``, preserving the dot separators."""
    stripped = _IGNORED.sub("", name)
    text = unicodedata.normalize(
        "NFC", stripped.translate({ord(char): _fold(char) for char in set(stripped)})
    )
    distinct_chars = set(text) - {"."}
    zero_digit_map = {
        ord(char): ord(char) - int(char) if char.isdecimal() else None
        for char in distinct_chars
    }
    bidi_class_map = {
        ord(char): _BIDI_CLASS_CODES.get(unicodedata.bidirectional(char), "-")
        for char in distinct_chars
    }
    return (
        text,
        _EMOJI.sub(_EMOJI_PLACEHOLDER, text),
        text.translate(zero_digit_map),
        text.translate(bidi_class_map),
    )


def _map_batch(names: pa.Array) -> pa.Array:
    mapped = [None if name is None else _map_name(name) for name in names.to_pylist()]
    return pa.array(mapped, pa.struct(dict.fromkeys(_FORMS, pa.string())))


# UDF output fields: mapped text, text with emoji placeholders, the zero of each digit's numeral system, bidi class codes.
_FORMS = ("text", "outline", "zeros", "directions")
_map_names = make_arrow_udf(
    _map_batch, StructType([StructField(form, StringType()) for form in _FORMS])
)
