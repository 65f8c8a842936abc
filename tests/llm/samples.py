"""Helpers for building small test corpora. All words, languages and sites are synthetic."""

from __future__ import annotations

import random
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nameloom.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing sh wh ly ou".split(),
    "de": "sch ein ung ver ch ie ge be ü ä pf tz keit ach zu ß".split(),
    "fr": "é è eau oi que ment ç aux ai ier elle ê eux tre vi pa".split(),
}

# Names that operators use for intermediate and output columns, plus some that need quoting.
CLASHING_COLUMNS = """
    id key hash content length piece pieces host path rule site_hash lines shelves scores votes prior cell draw
    axis_0 own_0 own_1 _key_hash _salt count digest size sketch stays matches found replaced page date KEPT a.b
""".split()


class TextGenerator:
    """Generate random text with word frequencies that follow Zipf's law."""

    def __init__(self, seed: int = 0, language: str = "en"):
        self.chance = random.Random(seed)
        self.vocabulary = [
            "".join(syllables)
            for size in (1, 2, 3)
            for syllables in product(SYLLABLES[language], repeat=size)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(3, len(self.vocabulary) + 3))
        )

    def words(self, num_words: int) -> list[str]:
        return self.chance.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for position in self.chance.sample(range(len(words)), num_edits):
            words[position] = self.chance.choice(self.vocabulary)
        return " ".join(words)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame as a local relation, which unlike a parallelized list needs no Python task to scan."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_texts_df(spark, texts) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    return make_df(
        spark, [(*row, len(row[1] or "")) for row in rows], SCHEMAS["documents"]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.expr("map('a', 1) AS unhashable"),
        *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS),
    )


def assert_clashing_columns_preserved(
    result_df: DataFrame, *overwritten_cols: str
) -> None:
    """Assert that the clashing input columns are unchanged, except those overwritten by output columns."""
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert {name for name in CLASHING_COLUMNS if row.get(name) != "mine"} == set(
        overwritten_cols
    )
