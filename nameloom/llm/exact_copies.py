"""Sort-based exact deduplication using only DataFrame operations.

Rows are range-partitioned by their normalized bytes and each partition is sorted on disk. A row whose bytes
differ from the previous row's starts a new duplicate group. Equality is always decided by comparing full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.llm.frames import ColumnOrName, null_to_empty, placeholder_names, restore
from nameloom.session import get_shuffle_partitions
from nameloom.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Range boundaries are sampled onto the driver, so the partition key holds only a prefix of the text. It is
# followed by a hash of the full text, which spreads texts with a common prefix across partitions.
_SPLITTER_BYTES = 16
_SAMPLED_ROWS_PER_PARTITION = 100


def mark_exact_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
    carry: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return each document's id and ``carry`` columns with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing ASCII whitespace; ``text_sha256`` is the digest of
    that normalized form. Each group keeps the row with the longest original text, breaking ties by smallest id.

    Null text is treated as empty, so null, empty and blank texts form one group. Null ids sort last. Repeated rows
    are counted individually, and exactly one row per group is kept. Texts are compared in full regardless of length,
    and empty input gives empty output. Output columns overwrite ``carry`` columns of the same name.
    """
    passthrough_df = documents.select(doc_id, *carry)
    placeholders = placeholder_names(passthrough_df)
    df = documents.select(
        doc_id, *carry, doc_id, F.length(null_to_empty(text)), _normalised(text)
    )
    df = (
        df.toDF(*placeholders, "keep_id", "length", "content")
        .withColumns(
            {
                "start": F.substring("content", 1, _SPLITTER_BYTES),
                "hash": F.xxhash64("content"),
            }
        )
        .join(F.broadcast(_find_skewed_hashes(documents, text)), "hash", "left")
        .withColumns(
            {"piece": F.pmod(F.xxhash64("keep_id"), "pieces"), "group_size": F.lit(1)}
        )
    )
    partial_df = _aggregate_duplicate_groups(
        df.repartitionByRange("start", "hash", "piece"),
        "start",
        "hash",
        "piece",
        "content",
    )
    # For skewed texts, only the best row in each salt bucket retains its content, which is used to merge the buckets.
    merge_key = F.when(F.col("kept") & F.isnotnull("piece"), F.col("content"))
    partial_df = partial_df.withColumns(
        {"text_sha256": F.sha2("content", 256), "content": merge_key}
    )
    partial_df = materialize(partial_df.drop("start", "hash", "pieces"))

    merged_df = _aggregate_duplicate_groups(
        partial_df.where("content IS NOT NULL"), "content"
    )
    merged_df = merged_df.select(
        "text_sha256", "piece", F.struct("keep_id", "group_size", "kept").alias("whole")
    )
    output_cols = {
        "keep_id": F.expr("if(whole IS NULL, keep_id, whole.keep_id)"),
        "group_size": F.coalesce("whole.group_size", "group_size"),
        "kept": F.expr("kept AND coalesce(whole.kept, true)"),
        "text_sha256": "text_sha256",
    }
    # There are at most a few salt buckets per partition, so this broadcast is bounded like the one above.
    return restore(
        partial_df.join(F.broadcast(merged_df), ["text_sha256", "piece"], "left"),
        passthrough_df,
        output_cols,
    )


def drop_exact_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: ColumnOrName = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their original columns."""
    packed_df = documents.select(doc_id, text, F.struct("*")).toDF(
        "id", "text", "document"
    )
    return (
        mark_exact_duplicates(packed_df, "id", carry=["document"])
        .where("kept")
        .select("document.*")
    )


def _normalised(text: ColumnOrName) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, null_to_empty(text)
    ).cast("binary")


def _find_skewed_hashes(documents: DataFrame, text: ColumnOrName) -> DataFrame:
    """Return the ``hash`` and salt bucket count (``pieces``) of texts whose duplicates would fill over half a partition.

    The result has fewer than twice as many rows as there are partitions. It is estimated from a sample, which
    affects only load balancing, not correctness.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    row_count = max(documents.count(), 1)
    sample_size = min(row_count, num_partitions * _SAMPLED_ROWS_PER_PARTITION)
    counts_df = (
        documents.sample(sample_size / row_count, seed=0)
        .groupBy(F.xxhash64(_normalised(text)).alias("hash"))
        .count()
    )
    num_buckets = F.least(
        "count", F.ceil(2 * num_partitions * F.col("count") / sample_size)
    )
    return counts_df.select("hash", num_buckets.alias("pieces")).where("pieces > 1")


def _aggregate_duplicate_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Flag the best row per ``keys`` as ``kept``, and give all rows its ``keep_id`` and the summed ``group_size``."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("length"), F.asc_nulls_last("keep_id")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "kept": F.row_number().over(rank_window) == 1,
            "keep_id": F.first("keep_id").over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
