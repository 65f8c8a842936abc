"""Normalise and validate names against a client's curated lists, the only source of allowed characters.

A Python UDF normalises each distinct name using the lists and encodes each character's class and script as one
symbol each. The validation rules are regular expressions that Spark applies to each label's text and encodings.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.hashing import name_node
from nameloom.functions.python import (
    make_arrow_udf,
    broadcast_object,
    register_pickle_by_value,
)
from nameloom.functions.sqltext import case_when, literal
from nameloom.sources.scratch import collect_bounded

register_pickle_by_value(__name__)

_MAX_LIST_ENTRIES = 200_000
_EMOJI_VARIATION_SELECTOR = "️"
_COMMON_SCRIPT = "common"

# Patterns that match invalid labels, in reporting priority order. ``classes`` uses E for an emoji, X for an
# unlisted character, M for a mark, R for a right-to-left character, C for one confusable with a Latin
# letter, D for a digit, L for any other letter and - for the rest. ``scripts`` uses one symbol per script.
LABEL_RULES = {
    "empty_label": ("classes", "^$"),
    "disallowed_character": ("classes", "X"),
    "misplaced_underscore": ("text", "[^_]_"),
    "reserved_hyphens": ("text", r"\A\p{ASCII}{2}--\p{ASCII}*\z"),
    "misplaced_mark": ("classes", "(?:^|E)M"),
    "mixed_scripts": ("scripts", r"(.)(?!\1)."),
    "mixed_directions": ("classes", "^(?=.*R)(?:[^R]|.*[LC])"),
    "confusable": ("classes", "^[^CLR]*+C[^LR]*+$"),
}


@dataclass(frozen=True)
class NameLists:
    """Character replacements, the class and script of each valid character, and a regex for the listed emoji."""

    replacements: dict[int, str]
    descriptions: dict[str, tuple[str, str]]
    emoji: re.Pattern

    def describe(self, label: str) -> tuple[str, str, str]:
        """Return the label's normalised text, classes and scripts. Emoji match longest first, with U+FE0F stripped."""
        text, descriptors = "", []
        for index, segment in enumerate(self.emoji.split(label)):
            if index % 2:
                text += segment.replace(_EMOJI_VARIATION_SELECTOR, "")
                descriptors.append(("E", ""))
            else:
                normalized = unicodedata.normalize(
                    "NFC", segment.translate(self.replacements)
                )
                text += normalized
                descriptors += [
                    self.descriptions.get(character, ("X", ""))
                    for character in normalized
                ]
                # NFC composition must not turn an unlisted character into a valid one.
                descriptors += [
                    ("X", "")
                    for character in segment
                    if ord(character) not in self.replacements
                ]
        return (
            text,
            "".join(char_class for char_class, _ in descriptors),
            "".join(script for _, script in descriptors),
        )


def read_name_lists(
    characters: DataFrame, emoji: DataFrame, confusables: DataFrame
) -> NameLists:
    """Collect the three list tables into a ``NameLists``. Their size is bounded by the size of Unicode."""
    char_rows = collect_bounded(characters, "characters", _MAX_LIST_ENTRIES)
    confusable_code_points = {
        row.code_point
        for row in collect_bounded(confusables, "confusables", _MAX_LIST_ENTRIES)
    }
    script_symbols = {
        script: chr(0x100 + index)
        for index, script in enumerate(sorted({row.script for row in char_rows}))
    }

    def classify_character(row) -> tuple[str, str]:
        flags = (
            row.is_mark,
            row.right_to_left,
            row.code_point in confusable_code_points,
            row.mapped_to.isdigit(),
        )
        char_class = "MRCDL-"[[*flags, row.script != _COMMON_SCRIPT, True].index(True)]
        return char_class, (
            "" if row.script == _COMMON_SCRIPT else script_symbols[row.script]
        )

    stripped_emoji = {
        row.emoji.replace(_EMOJI_VARIATION_SELECTOR, "")
        for row in collect_bounded(emoji, "emoji", _MAX_LIST_ENTRIES)
    } - {""}
    patterns = (
        "".join(
            f"{re.escape(character)}{_EMOJI_VARIATION_SELECTOR}?"
            for character in sequence
        )
        for sequence in sorted(stripped_emoji, key=len)[::-1]
    )
    return NameLists(
        {row.code_point: row.mapped_to for row in char_rows},
        {
            row.mapped_to: classify_character(row)
            for row in char_rows
            if row.mapped_to == chr(row.code_point)
        },
        re.compile(f"({'|'.join(patterns) or '(?!)'})"),
    )


def normalize_by_lists(names: DataFrame, name_lists: NameLists) -> DataFrame:
    """Add ``normalized_name`` and ``node`` for each valid ``name``, or ``problem`` if invalid. Names must be non-null."""
    get_name_lists = broadcast_object(names.sparkSession, name_lists)
    label_type = pa.struct(dict.fromkeys(("text", "classes", "scripts"), pa.string()))

    def describe_batch(batch):
        describe = get_name_lists().describe
        return pa.array(
            [list(map(describe, name.split("."))) for name in batch.to_pylist()],
            pa.list_(label_type),
        )

    describe_udf = make_arrow_udf(
        describe_batch, "array<struct<text: string, classes: string, scripts: string>>"
    )
    rule_cases = {
        f"exists(_labels, label -> label.{field} RLIKE {literal(pattern)})": literal(
            problem
        )
        for problem, (field, pattern) in LABEL_RULES.items()
    }
    return (
        names.withColumn("_labels", describe_udf("name"))
        .withColumn("problem", F.expr(case_when(rule_cases)))
        .withColumn(
            "normalized_name",
            F.expr("if(problem IS NULL, array_join(_labels.text, '.'), NULL)"),
        )
        .select(
            *names.columns,
            "normalized_name",
            name_node("normalized_name").alias("node"),
            "problem",
        )
    )
