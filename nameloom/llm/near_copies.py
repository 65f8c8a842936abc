"""Near-duplicate detection and removal using a self-join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.llm.chosen_path import find_candidate_groups
from nameloom.llm.frames import (
    ColumnOrName,
    column,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.llm.set_comparison import count_links
from nameloom.llm.shingles import sketch_column
from nameloom.operators.components import connected_components
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` words long. Every link is verified exactly. A pair right at the threshold
    is found with probability at least ``recall``, and more similar pairs with much higher probability.
    The other two settings bound the work per task: ``bucket_size`` is the number of sets compared by sketch
    in one bucket, and ``block_shingles`` is the number of shingles per block in the exact comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 250
    block_shingles: int = 1_000_000


def jaccard_join(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each document's id, ``class_id``, ``class_size`` and number of ``links`` to other documents.

    A class is a near-duplicate cluster: a connected component of the link graph, identified by its smallest id.
    Comparison ignores case and punctuation. A text shorter than one shingle links only to texts with the same
    words, and null, empty and blank texts link only to each other. Null ids sort last. Duplicate rows count as
    separate documents and link to each other. Texts are never truncated, empty input gives empty output, and
    other columns are ignored regardless of their names.
    """
    return _cluster_documents(documents, doc_id, text, similarity).select(
        F.col("key.id").alias(doc_id),
        F.col("class_key.id").alias("class_id"),
        "class_size",
        "links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster, choosing the smallest id and preserving all columns."""
    duplicate_keys = materialize(
        _cluster_documents(documents, doc_id, text, similarity)
        .where("class_size > 1")
        .groupBy("key", F.expr("key = class_key AS stays"))
        .count()
        .where("NOT stays OR count > 1")
        .drop("count")
    )
    flagged_df = size_aware_join(
        isolate_columns(documents, key=_row_key(doc_id, text)), duplicate_keys, "key"
    )
    deduplicated_df = flagged_df.where("stays IS NULL")
    if not duplicate_keys.where("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.where("stays").dropDuplicates(["key"])
        )
    return restore(deduplicated_df, documents)


def _row_key(doc_id: str, text: ColumnOrName) -> Column:
    """Build a composite key that identifies and orders rows even when ids are null or duplicated."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        column(doc_id).alias("id"),
        F.xxhash64(text).alias("hash"),
    )


def _cluster_documents(
    documents: DataFrame, doc_id: str, text: ColumnOrName, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``class_key`` (the minimum key in its cluster), ``class_size`` and ``links``."""
    texts = documents.select(
        _row_key(doc_id, text).alias("key"), null_to_empty(text).alias("text")
    )
    sketched_docs = materialize(
        texts.withColumn("set", sketch_column("text", similarity.shingle_words)).select(
            "key", "set.*"
        )
    )
    # Collapse documents with identical shingles into one set before the join. The materialized set ids
    # follow the digests, so their order is uncorrelated with the text content.
    shingle_sets = materialize(
        sketched_docs.groupBy("digest", "size", "sketch")
        .agg(F.count("*").alias("copies"), F.min("key").alias("key"))
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    sketches = shingle_sets.select("set_no", "sketch")
    candidate_groups = materialize(
        find_candidate_groups(
            sketches, similarity.threshold, similarity.recall, similarity.bucket_size
        )
    )
    candidate_sets = materialize(
        size_aware_join(
            shingle_sets.select("key", "set_no", "size", "copies"),
            candidate_groups,
            "set_no",
            how="semi",
        )
    )
    candidate_texts = (
        size_aware_join(texts, candidate_sets, "key", row_bytes=128, how="inner")
        .drop("key")
        .dropDuplicates(["set_no"])
    )
    links = materialize(
        count_links(
            candidate_groups,
            candidate_texts,
            similarity.threshold,
            similarity.shingle_words,
            similarity.block_shingles,
        )
    )

    components = connected_components(links.selectExpr("set_no AS a", "linked_to AS b"))
    linked_sets = materialize(
        shingle_sets.join(
            links.groupBy("set_no").agg(F.sum("links").alias("links")), "set_no", "left"
        )
        .withColumn("links", F.expr("coalesce(links, 0) + copies - 1"))
        .where("links > 0")
        .join(components.selectExpr("vertex AS set_no", "smallest"), "set_no", "left")
        .selectExpr(
            "digest", "key", "copies", "links", "coalesce(smallest, set_no) AS class_no"
        )
    )
    clusters = linked_sets.groupBy("class_no").agg(
        F.min("key").alias("class_key"), F.sum("copies").alias("class_size")
    )
    row_bytes = F.octet_length(null_to_empty("class_key.id")) + 128
    assignments = size_aware_join(
        linked_sets, clusters, "class_no", spread_by=["digest"], row_bytes=row_bytes
    )
    assignments = materialize(
        assignments.select("digest", "class_key", "class_size", "links")
    )
    clustered_docs = size_aware_join(
        sketched_docs.select("key", "digest"),
        assignments,
        "digest",
        spread_by=["key"],
        row_bytes=row_bytes,
    )
    return clustered_docs.selectExpr(
        "key",
        "coalesce(class_key, key) AS class_key",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(links, 0) AS links",
    )
