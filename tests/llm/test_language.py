"""Tests for language identification, using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from nameloom.llm.language import (
    extract_declared_language,
    fit_language_id_model,
    identify_languages,
    extract_prose,
)
from tests.llm.samples import (
    SYLLABLES,
    TextGenerator,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_dicts, rows_of

SCHEMA = "doc_id long, text string, site string, tag string"
# A word that all three languages use equally often.
SHARED_WORD = "ok"


@pytest.fixture(scope="module")
def model(spark):
    generators = {language: TextGenerator(1, language) for language in SYLLABLES}
    rows = [
        (f"{generator.text(60)[:200]} {SHARED_WORD}", tag)
        for tag, generator in generators.items()
        for _ in range(80)
    ]
    return fit_language_id_model(
        make_df(
            spark,
            [*rows, (None, "en"), ("", "xx"), ("zzz", None)],
            "text string, lang string",
        )
    )


def predict_languages(spark, model, rows) -> dict:
    result_df = identify_languages(
        make_df(spark, rows, SCHEMA), model, "text", "site", "tag"
    )
    return {
        doc_id: rest
        for doc_id, *rest in rows_of(
            result_df.select("doc_id", "language", "confidence", "kept")
        )
    }


def test_identifies_held_out_documents_from_text_only(spark, sample_tables):
    documents = spark.read.parquet(str(sample_tables / "sf0.01" / "documents.parquet"))
    model = fit_language_id_model(
        documents.where("doc_id % 2 = 0"), texts_per_language=60
    )
    predictions = collect_dicts(
        identify_languages(documents.where("doc_id % 2 = 1"), model).select(
            "lang", "language", "kept"
        )
    )
    assert (
        np.mean([row["kept"] and row["lang"] == row["language"] for row in predictions])
        > 0.97
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, like_a_cluster
):
    hosts = {"fr": "a.french.com", "de": "german.com", "en": "english.com"}
    generators = {host: TextGenerator(2, language) for language, host in hosts.items()}
    background_rows = [
        (None, generator.text(30), host, None)
        for host, generator in generators.items()
        for _ in range(40)
    ]
    cases = {
        1: (SHARED_WORD, "new.com", "de-AT", "de"),
        2: (SHARED_WORD, "new.co.uk", None, "en"),
        3: (SHARED_WORD, "a.french.com", None, "fr"),
        4: (SHARED_WORD, "b.french.com", None, "fr"),
        5: (TextGenerator(9, "en").text(50), "a.french.com", "de", "en"),
    }
    rows = [(doc_id, *case[:3]) for doc_id, case in cases.items()]
    actual = predict_languages(
        spark, model, [*background_rows, *rows, (6, SHARED_WORD, "other.net", None)]
    )
    assert {doc_id: actual[doc_id][::2] for doc_id in cases} == {
        key: [case[3], True] for key, case in cases.items()
    }
    assert not actual[6][2]


def test_posterior_matches_direct_computation(spark, model):
    hosts = ["a.x.de", "a.x.de", "b.x.de", "y.de", "z.org", "z.org", "a.x.de"]
    texts = [SHARED_WORD, "sch", "the", "eau", SHARED_WORD, "in", "ok ok"]
    tags = ["fr", None, None, "it", "EN", None, None]
    likelihoods = np.exp(model.log_likelihoods(pa.array(texts)).to_pylist())
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    actual = predict_languages(spark, model, list(zip(range(7), texts, hosts, tags)))
    for doc_id, host in enumerate(hosts):
        labels = host.split(".")
        suffixes = "", labels[-1], ".".join(labels[-2:]), host
        level_masks = [
            np.array([other.endswith(suffix) for other in hosts]) for suffix in suffixes
        ]
        prior = np.ones(4)
        for parent_mask, child_mask in zip(
            level_masks, [*level_masks[1:], np.arange(7) == doc_id]
        ):
            prior = text_probs[parent_mask & ~child_mask].sum(axis=0) + prior
            prior *= 10 / prior.sum()
        declared = {"it": "und", "EN": "en"}.get(tags[doc_id], tags[doc_id])
        classes = np.array(model.classes)
        odds = np.where(classes == declared, 20, 1) * np.where(
            classes == labels[-1], 5, 1
        )
        scores = likelihoods[doc_id] * (0.99 * prior / 10 + 0.01 / 4) * odds
        assert actual[doc_id][:2] == [
            classes[scores.argmax()],
            pytest.approx(scores.max() / scores.sum()),
        ]


def test_handles_edge_case_rows(spark, model):
    german_text = TextGenerator(3, "de").text(200_000)
    rows = [(1, None, "a.de", "de"), (2, "", None, None), (3, "12 ?!", "b.de", "de")]
    rows += [
        (4, "совсем другой язык", None, "en"),
        *[(None, german_text, None, None)] * 2,
    ]
    result_df = identify_languages(
        with_clashing_columns(make_df(spark, rows, SCHEMA)),
        model,
        "text",
        "site",
        "tag",
    )
    assert_clashing_columns_preserved(result_df, "KEPT")
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3, 4)] + [
        (None, "de", True)
    ] * 2
    assert_rows_equal(result_df.select("doc_id", "language", "kept"), expected)


def test_tie_resolves_to_first_language_and_is_not_kept(spark):
    tied_model = fit_language_id_model(
        make_df(
            spark,
            [("same words", "nn"), ("same words", "nb")],
            "text string, lang string",
        )
    )
    assert predict_languages(spark, tied_model, [(1, "same words", None, None)]) == {
        1: ["nb", pytest.approx(0.5), False]
    }


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    tags = [
        first + second
        for first in "abcdefghijkl"
        for second in "abcdefghijklmnopqrstuvwxy"
    ]
    rows = [(" ".join([tag * 3] * 9), tag) for tag in tags] * 2 + [("junk", "junk")]
    large_model = fit_language_id_model(
        make_df(spark, rows, "text string, lang string").coalesce(1), min_texts=2
    )
    assert (
        large_model.languages == tuple(tags)
        and large_model.log_probabilities.size <= 1 << 24
    )
    assert (
        large_model.classes[
            np.argmax(large_model.log_likelihoods(pa.array(["kxkxkx"])).to_pylist())
        ]
        == "kx"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict_languages(spark, model, []) == {}
    empty_model = fit_language_id_model(make_df(spark, [], "text string, lang string"))
    assert predict_languages(spark, empty_model, [(1, "words", None, "en")]) == {
        1: ["und", 1.0, False]
    }


def test_extracts_declared_language_and_prose_from_html(spark):
    pages = [
        (
            "<HTML class=a LANG='de-CH'><nav>menu</nav><p>gr&uuml;n<script>x='</p>'</script>",
            "de-CH",
            "grün",
        ),
        (
            '<meta content="fr" http-equiv="Content-Language"><!-- <html> -->a < b',
            "fr",
            "a < b",
        ),
        ('<html><p lang="es">open<style>p{', None, "open"),
        (
            "<html lang=en><nav-bar></nav-bar><footer-links></footer-links><p>all<footer>no</footer>",
            "en",
            "all",
        ),
        ("<style-guide><nav>never closed<p>" + "<nav>" * 50_000, None, "never closed"),
        (None, None, ""),
    ]
    result_df = make_df(spark, pages, "html string").select(
        "html", extract_declared_language("html"), extract_prose("html")
    )
    assert [
        (html, tag, text.strip()) for html, tag, text in result_df.collect()
    ] == pages
