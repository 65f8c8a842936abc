"""Unsupervised topic clustering without keyword lists, using only DataFrame operations.

Texts and their words form a bipartite graph, whose communities are found by alternating updates (Barber, 2007):
each word gets the topic counts of the texts that contain it, and each text is reassigned to the topic that its words
score highest relative to that topic's share of all texts. All words of every text are used, with no truncation.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.llm.frames import (
    ColumnOrName,
    column,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.operators.joins import size_aware_join
from nameloom.session import choose_partition_count
from nameloom.sources.scratch import materialize

# Number of hash buckets for words and for groups, which bounds the size of the broadcast count table.
_TERMS, _GROUP_TERMS = 1 << 17, 1 << 12
# Smoothing added to a word's document frequency, to down-weight words that occur in only two or three texts.
_RARE_TERM_THRESHOLD = 5
# Each task shuffles a partial count for nearly every term, so it should read each term many times to amortize that.
_TERMS_PER_TASK = 128 * _TERMS
_MAX_TOPICS_IN_ARRAY = 32


def assign_topics(
    documents: DataFrame,
    text: ColumnOrName = "text",
    within: ColumnOrName | None = None,
    doc_id: ColumnOrName = "doc_id",
    *,
    topics: int = 8,
    passes: int = 6,
) -> DataFrame:
    """Add each document's ``topic``, an ID below ``topics``, numbered from 0 by descending count of distinct texts.

    Topics are learned and numbered separately for each value of ``within``. Pass the language column, or the topics
    will just be the languages. ``doc_id`` is only used to spread duplicates of a text across tasks.

    The topic is null for a text that is null, empty or has no word of at least four letters. Rows with a null group
    form their own group. Duplicate texts count once and share a topic, and ties are broken deterministically. Empty
    input gives empty output. An existing ``topic`` column is overwritten; all other columns are preserved.
    """
    group = null_to_empty(F.lit(None) if within is None else within)
    text = null_to_empty(text)
    work_df = isolate_columns(
        documents,
        id=column(doc_id),
        group=group,
        text=text,
        key=F.xxhash64(group, text),
    )
    distinct_df = work_df.select(
        "key", "group", _extract_terms().alias("terms")
    ).distinct()
    texts_df = materialize(distinct_df.withColumn("size", F.size("terms"))).where(
        "size > 0"
    )
    # Give all texts in a group the same negative sentinel term, whose counts are then the group's topic sizes.
    texts_df = texts_df.withColumn(
        "of_group", -1 - F.pmod(F.hash("group"), F.lit(_GROUP_TERMS))
    )
    num_texts, total_terms = texts_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_partitions = choose_partition_count(
        documents.sparkSession, total_terms // _TERMS_PER_TASK
    )

    labelled_df = texts_df.withColumns(
        {"was": F.lit(-1), "topic": F.pmod("key", F.lit(topics))}
    )
    counts_df = None
    for _ in range(passes):
        counts_df = materialize(
            _update_term_counts(labelled_df.coalesce(num_partitions), counts_df, topics)
        )
        assignments_df = materialize(
            _reassign_topics(
                labelled_df.coalesce(num_partitions),
                counts_df,
                topics,
                num_texts.bit_length() or 1,
            )
        )
        labelled_df = size_aware_join(texts_df, assignments_df, "key", row_bytes=32)

    size_window = Window.partitionBy("group").orderBy(F.desc("count"), "topic")
    topic_ranks_df = materialize(
        labelled_df.groupBy("group", "topic")
        .count()
        .withColumn("rank", F.row_number().over(size_window))
    )
    ranked_df = size_aware_join(
        labelled_df,
        topic_ranks_df,
        "group",
        "topic",
        spread_by=["key"],
        row_bytes=F.length("group") + 64,
    )
    text_topics_df = materialize(
        ranked_df.groupBy("key").agg(F.expr("min(rank) - 1 AS topic"))
    )
    return restore(
        size_aware_join(work_df, text_topics_df, "key", spread_by=["id"], row_bytes=32),
        documents,
        {"topic": "topic"},
    )


def _extract_terms() -> Column:
    """Return the distinct term IDs of words with four or more letters in ``text``, hashed separately per group."""
    words = F.regexp_extract_all("text", F.lit(r"\p{L}{4,}"), 0)
    return F.array_distinct(
        F.transform(
            words, lambda word: F.pmod(F.hash("group", F.lower(word)), F.lit(_TERMS))
        )
    )


def _update_term_counts(
    labelled_df: DataFrame, earlier: DataFrame | None, num_topics: int
) -> DataFrame:
    """Count the texts per topic that contain each ``term``, updating ``earlier`` from reassigned texts only."""
    topic_ids = range(num_topics)
    deltas_df = (
        labelled_df.where("topic != was")
        .select(
            "topic",
            "was",
            F.explode(F.array_append("terms", F.col("of_group"))).alias("term"),
        )
        .groupBy("term")
        .agg(
            *(
                F.expr(f"sum(double(topic = {n}) - double(was = {n})) AS more_{n}")
                for n in topic_ids
            )
        )
    )
    if earlier is None:
        return deltas_df.toDF("term", *(f"in_{n}" for n in topic_ids))
    total_exprs = (f"in_{n} + coalesce(more_{n}, 0) AS in_{n}" for n in topic_ids)
    return earlier.join(deltas_df, "term", "left").selectExpr("term", *total_exprs)


def _with_term_counts(
    terms_df: DataFrame, counts_df: DataFrame, num_topics: int, count_bits: int
) -> DataFrame:
    """Add the per-topic counts of each row's ``term``. Each fits in ``count_bits`` bits, so several pack into a long.

    This runs for every word in every pass, and a join would be bound by memory latency. The packed longs are
    therefore looked up in a dense array indexed by term, which stays in the CPU cache.
    """
    spark = terms_df.sparkSession
    counts_per_long = 63 // count_bits
    topic_batches = list(batched(range(num_topics), counts_per_long))
    pack_exprs = [
        " | ".join(
            f"bigint(coalesce(in_{n}, 0)) << {n % counts_per_long * count_bits}"
            for n in batch
        )
        for batch in topic_batches
    ]
    # Only whole-stage codegen avoids copying the array for each row, and Spark disables it for very wide rows.
    if (
        num_topics <= _MAX_TOPICS_IN_ARRAY
        and spark.conf.get("spark.sql.codegen.wholeStage") == "true"
    ):
        dense_counts_df = (
            spark.range(_TERMS, numPartitions=1)
            .toDF("term")
            .join(F.broadcast(counts_df), "term", "left")
        )
        entry_expr = f"struct(term, array({', '.join(pack_exprs)}) AS longs)"
        lookup_df = dense_counts_df.selectExpr(
            f"flatten(sort_array(collect_list({entry_expr})).longs)"
        )
        terms_df = terms_df.withColumn("longs", lookup_df.scalar())
        terms_df = terms_df.withColumns(
            {
                f"long_{n}": F.expr(f"longs[term * {len(pack_exprs)} + {n}]")
                for n in range(len(pack_exprs))
            }
        )
    else:
        lookup_df = counts_df.selectExpr(
            "term", *(f"{expr} AS long_{n}" for n, expr in enumerate(pack_exprs))
        )
        terms_df = terms_df.join(F.broadcast(lookup_df), "term")
    unpack_exprs = (
        f"double(long_{n // counts_per_long} >> {n % counts_per_long * count_bits} & {(1 << count_bits) - 1}L)"
        for n in range(num_topics)
    )
    return terms_df.drop("longs").withColumns(
        {f"in_{n}": F.expr(expr) for n, expr in enumerate(unpack_exprs)}
    )


def _reassign_topics(
    labelled_df: DataFrame, counts_df: DataFrame, num_topics: int, count_bits: int
) -> DataFrame:
    """Return each text's next ``topic``, excluding its own counts, which would only reinforce its current topic."""
    topic_ids = range(num_topics)
    doc_freq = F.expr(" + ".join(f"in_{n}" for n in topic_ids))
    counts_df = counts_df.withColumn("texts", doc_freq)
    shares_df = counts_df.where("term < 0").selectExpr(
        "term AS of_group", *(f"in_{n} / texts AS share_{n}" for n in topic_ids)
    )
    total_excluding_self = f"({' + '.join(f'for_{n}' for n in topic_ids)} - own)"
    # Round so that floating-point summation order cannot decide a tie.
    score_exprs = (
        f"round(for_{n} - if(topic = {n}, own, 0) - {total_excluding_self} * share_{n}, 9)"
        for n in topic_ids
    )
    terms_df = labelled_df.select(
        "key", "topic", "of_group", F.explode("terms").alias("term")
    )
    return (
        _with_term_counts(terms_df, counts_df, num_topics, count_bits)
        .withColumn("own", 1 / (doc_freq + _RARE_TERM_THRESHOLD))
        .groupBy("key", "topic", "of_group")
        .agg(
            F.sum("own").alias("own"),
            *(F.expr(f"sum(in_{n} * own) AS for_{n}") for n in topic_ids),
        )
        .join(F.broadcast(shares_df), "of_group")
        .selectExpr("key", "topic AS was", f"array({', '.join(score_exprs)}) AS scores")
        .selectExpr(
            "key", "was", "array_position(scores, array_max(scores)) - 1 AS topic"
        )
    )
