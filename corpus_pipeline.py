"""Five-stage pipeline that turns raw documents into a training mix, materializing each stage as Parquet.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return exactly the ``documents`` schema, so any extra input columns are dropped regardless of their names.
Empty input produces empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom.llm.boilerplate import remove_boilerplate
from nameloom.llm.decontamination import find_benchmark_items
from nameloom.llm.jobs import draw_mix
from nameloom.llm.language import fit_language_id_model, identify_languages
from nameloom.llm.near_copies import drop_near_duplicates
from nameloom.llm.tables import read_table
from nameloom.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and set ``lang`` to the detected language.

    The model is trained on the documents' own language tags, so untagged input yields no rows. Null, empty and
    letterless texts are dropped. Null, invalid or wrong tags are corrected. Duplicate rows get the same result.
    """
    docs = _prepare_stage_input(spark, docs)
    classified_df = identify_languages(
        docs, fit_language_id_model(docs), "text", host="source", declared="lang"
    )
    return (
        classified_df.where("kept")
        .withColumn("lang", F.col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, and drop documents that contained only boilerplate.

    Exact duplicates count as one page, so the deduplication stage can still keep one of them. ``n_chars`` is
    recomputed for modified texts. Null and empty texts pass through unchanged, and null sources form one group.
    """
    cleaned_df = remove_boilerplate(
        _prepare_stage_input(spark, docs), copies_count_once=True
    )
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        cleaned_df.where(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(_prepare_stage_input(spark, docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    flagged_df = find_benchmark_items(
        _prepare_stage_input(spark, docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the mix, with their ``topic``, ``tokens`` and sampling ``probability``.

    Topics are fitted per language. A null source, language or topic forms its own stratum. Null and empty texts
    have no topic and no tokens, and are never sampled unless other texts without a topic share their source and
    language. Rows with the same id, including null, get the same random draw.
    """
    return draw_mix(_prepare_stage_input(spark, docs)).where("sampled").drop("sampled")


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the document columns, and lower the Arrow batch size from 64 MB to 4 MB unless already configured."""
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
