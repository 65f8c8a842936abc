"""Tests for the corpus pipeline stages, in isolation and end to end."""

from itertools import product

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from nameloom.llm.tables import SCHEMAS
from nameloom.sources.scratch import materialize
from tests.llm.samples import (
    TextGenerator,
    make_documents_df,
    make_df,
    with_clashing_columns,
)
from tests.support.compare import collect_dicts

ENGLISH = TextGenerator(1, "en")
GERMAN = TextGenerator(2, "de")
MENU = ENGLISH.text(6)
ITEM = ENGLISH.text(30)
STORY = ENGLISH.text(200)
CLEAN_ROWS = [
    *(
        (n, ENGLISH.text(80) + f"\n{MENU}" * (n % 2), "en", "web")
        for n in range(100, 160)
    ),
    *((n, GERMAN.text(80), "de", None) for n in range(160, 190)),
    (190, ENGLISH.text(100_000), "en", "books"),
    (None, GERMAN.text(50), None, "web"),
]
# Documents each stage must drop, followed by those that must be kept even if a stage modifies or evaluates them.
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, "1234 ?!", "de", "web"),
    ],
    "line_dedup": [(4, f"{MENU}\n {MENU}", "en", "web")],
    "near_duplicates": [
        *((n, STORY, "en", "web") for n in range(11, 20)),
        (20, STORY + " th", "en", "books"),
    ],
    "decontamination": [
        (
            30,
            f"{ENGLISH.text(70)} {ENGLISH.edited(ITEM, 3)} {ENGLISH.text(9)}",
            "en",
            "web",
        )
    ],
}
ORIGINAL_ROWS = [(10, STORY, "en", "web"), (10, STORY, "en", "web")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    make_documents_df(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rows = [
        *CLEAN_ROWS,
        *ORIGINAL_ROWS,
        *(row for cases in DROPPED_ROWS_BY_STAGE.values() for row in cases),
    ]
    docs_df, expected_ids = make_documents_df(spark, rows), {row[0] for row in rows}
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, with_clashing_columns(docs_df), folder))
        expected_ids -= {row[0] for row in DROPPED_ROWS_BY_STAGE[name]}
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids, name

    docs_by_id = {row["doc_id"]: row for row in collect_dicts(docs_df)}
    assert (
        docs_df.count() == len(docs_by_id)
        and docs_by_id[10]["text"] == STORY
        and docs_by_id[None]["lang"] == "de"
    )
    assert all(
        MENU not in row["text"] and row["n_chars"] == len(row["text"])
        for row in docs_by_id.values()
    )
    # Exclude the very long document: it dominates the token count, so all the others would be fully sampled.
    mixed_rows = collect_dicts(
        STAGES[-1][1](
            spark, with_clashing_columns(docs_df.where("n_chars < 100000")), folder
        )
    )
    assert 0 < len(mixed_rows) < len(docs_by_id) - 1 and all(
        row.items() >= docs_by_id[row["doc_id"]].items() for row in mixed_rows
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", []),
        ("line_dedup", [1, 2, 3]),
        ("near_duplicates", [1]),
        ("decontamination", [1, 2, 3]),
    ],
)
def test_each_stage_handles_null_and_empty_text_in_isolation(spark, folder, name, kept):
    blank_rows = [(1, None, None, None), (2, "", "en", "web"), (3, None, "de", "web")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*blank_rows, *CLEAN_ROWS])
    )
    actual_ids = [
        row.doc_id
        for row in dict(STAGES)[name](spark, docs_df, folder).select("doc_id").collect()
    ]
    assert sorted(actual_ids, key=str) == sorted(
        [*kept, *(row[0] for row in CLEAN_ROWS)], key=str
    )


def test_mixing_handles_very_long_texts_and_drops_blank_ones(spark, folder):
    blank_rows = [(doc_id, (None, "")[doc_id % 2], "en", "web") for doc_id in range(40)]
    mixed_df = dict(STAGES)["mixing"](
        spark, make_documents_df(spark, blank_rows + CLEAN_ROWS), folder
    )
    sampled_ids = {row.doc_id for row in mixed_df.collect()}
    assert sampled_ids and sampled_ids <= {row[0] for row in CLEAN_ROWS}


def test_mixing_detects_topics_from_sparse_keywords_in_long_texts(spark, folder):
    # Synthetic filler texts in which only eight keywords identify the topic.
    generator, rows = TextGenerator(7), []
    for topic, num_docs in enumerate([90, 60]):
        keywords = generator.vocabulary[1000 + 12 * topic :][:12]
        for _ in range(num_docs):
            words = ["filler"] * 2000
            for position in generator.chance.sample(range(2000), 8):
                words[position] = generator.chance.choice(keywords)
            rows.append((len(rows), " ".join(words), None, str(topic)))
    mixed_df = dict(STAGES)["mixing"](spark, make_documents_df(spark, rows), folder)
    assert set(mixed_df.select("source", "topic").collect()) == {("0", 0), ("1", 1)}


def test_language_id_corrects_many_invalid_tags(spark, folder):
    mislabeled_rows = [
        (None, ENGLISH.text(40), "x" + "".join(tag), "web")
        for tag in product("abcdefghij", repeat=3)
    ]
    result_df = dict(STAGES)["language_id"](
        spark, make_documents_df(spark, mislabeled_rows + CLEAN_ROWS), folder
    )
    assert dict(result_df.groupBy("lang").count().collect()) == {"en": 1061, "de": 31}


def test_pipeline_handles_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.collect() == [] and result_df.columns == [
        *DOCUMENT_COLUMNS,
        "topic",
        "tokens",
        "probability",
    ]
