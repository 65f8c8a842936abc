"""Tests that topic assignment recovers known topics from text alone. All texts are synthetic."""

import re
from collections import Counter

from nameloom.llm.topics import assign_topics
from nameloom.sources.scratch import materialize
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_documents_df,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import rows_of
from tests.support.plans import get_executed_plan


def test_recovers_known_topics_per_language_without_python_udfs(spark, monkeypatch):
    rows, plans = [], []
    for language in ("en", "de"):
        generator = TextGenerator(5, language)
        for true_topic, num_docs in enumerate([400, 250, 120]):
            keywords = generator.vocabulary[1000 + 60 * true_topic :][:60]
            for _ in range(num_docs):
                words = generator.words(150) + generator.chance.choices(keywords, k=50)
                rows.append(
                    (
                        len(rows),
                        " ".join(generator.chance.sample(words, 200)),
                        language,
                        str(true_topic),
                    )
                )

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("nameloom.llm.topics.materialize", materialize_spy)
    counts = Counter(
        rows_of(
            assign_topics(make_documents_df(spark, rows), within="lang").select(
                "source", "topic"
            )
        )
    )
    assert sum(
        count
        for (true_topic, topic), count in counts.items()
        if int(true_topic) == topic
    ) > 0.95 * len(rows)
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_sparse_keywords_determine_topic_regardless_of_position(spark):
    generator, rows = TextGenerator(7), []
    for true_topic, num_docs in enumerate([90, 60]):
        keywords = generator.vocabulary[1000 + 12 * true_topic :][:12]
        for _ in range(num_docs):
            words = ["filler"] * 2000
            for position in generator.chance.sample(range(2000), 8):
                words[position] = generator.chance.choice(keywords)
            rows.append((len(rows), " ".join(words), "en", str(true_topic)))
    counts = Counter(
        rows_of(assign_topics(make_documents_df(spark, rows)).select("source", "topic"))
    )
    assert counts == {("0", 0): 90, ("1", 1): 60}


def test_handles_edge_case_rows_and_empty_input(spark, like_a_cluster):
    texts = [None, "", "a b 12", "some words " * 100_000, "other words", "other words"]
    result_df = assign_topics(
        with_clashing_columns(make_texts_df(spark, texts)).selectExpr(
            "*", "'mine' AS topic"
        ),
        passes=1,
    )
    assert_clashing_columns_preserved(result_df)
    topics = [topic for _, topic in rows_of(result_df.select("doc_id", "topic"))]
    assert (
        topics[:3] == [None] * 3
        and {0} <= set(topics[3:]) <= {0, 1}
        and topics[4] == topics[5]
    )
    assert assign_topics(make_texts_df(spark, []), passes=1).collect() == []


def test_term_count_lookup_avoids_join_and_matches_join_fallback(
    spark, configure, monkeypatch
):
    generator, plans = TextGenerator(3), []
    documents_df = make_texts_df(spark, [generator.text(60) for _ in range(300)])

    def materialize_spy(df):
        if "was" in df.columns:
            plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("nameloom.llm.topics.materialize", materialize_spy)
    array_lookup_rows = rows_of(
        assign_topics(documents_df, passes=2).select("doc_id", "topic")
    )
    assert plans and not any(re.search(r"Join \[term#.*Inner", plan) for plan in plans)
    configure({"spark.sql.codegen.wholeStage": "false"})
    assert (
        rows_of(assign_topics(documents_df, passes=2).select("doc_id", "topic"))
        == array_lookup_rows
    )
    assert re.search(r"Join \[term#.*Inner", plans[-1])
