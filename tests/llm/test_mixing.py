"""Tests that raking meets all marginal targets at once and that sampling follows the resulting probabilities."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from nameloom.llm.mixing import Tempered, mix_to_targets, rake, word_count
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_df,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_executed_plan, collect_stage_metrics

SCHEMA = "doc_id long, source string, lang string, topic string, words long"


@pytest.fixture(scope="module")
def documents(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [6, 2, 1, 1])[0]
        language = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices(
            ["news", "science"], [3, 1] if language == "en" else [1, 1]
        )[0]
        rows.append(
            (
                doc_id,
                source,
                language,
                topic,
                rng.randint(1, 400 if source == "books" else 100),
            )
        )
    return make_df(spark, rows, SCHEMA)


def test_expected_shares_are_exact_and_sampled_shares_are_close(documents):
    targets = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": Tempered(0),
    }
    mixed_df = mix_to_targets(documents, targets, "words", token_share=0.3)
    pdf = mixed_df.toPandas().replace({"source": {"code": "rest", None: "rest"}})
    shares = {
        "source": {"web": 0.4, "books": 0.4, "rest": 0.2},
        "lang": targets["lang"],
        "topic": {"news": 0.5},
    }
    for sample_tokens, tolerance in (
        (pdf.probability * pdf.tokens, 1e-4),
        (pdf.sampled * pdf.tokens, 0.03),
    ):
        assert sample_tokens.sum() / pdf.tokens.sum() == pytest.approx(
            0.3, abs=tolerance
        )
        for axis, expected in shares.items():
            actual = sample_tokens.groupby(pdf[axis]).sum() / sample_tokens.sum()
            assert {value: actual[value] for value in expected} == pytest.approx(
                expected, abs=tolerance
            )
    assert (
        "Python" not in (plan := get_executed_plan(mixed_df))
        and "- Exchange" not in plan
    )
    assert_rows_equal(
        mix_to_targets(documents.repartition(3), targets, "words", token_share=0.3),
        mixed_df,
    )


def run_raking(
    spark, cells: dict[str, int], targets, token_share: float
) -> dict[str, float]:
    cells_df = make_df(
        spark,
        [(list(cell), tokens) for cell, tokens in cells.items()],
        "cell array<string>, tokens long",
    )
    return {
        "".join(cell): rate
        for cell, rate in rake(cells_df, targets, token_share).collect()
    }


@pytest.mark.parametrize("cells_per_task", [1, 100])
def test_raking_preserves_odds_ratio_regardless_of_task_count(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr("nameloom.llm.mixing._CELLS_PER_TASK", cells_per_task)
    rates = run_raking(
        spark,
        {"ax": 900, "ay": 100, "bx": 300, "by": 700},
        [{"a": 1, "b": 3}, Tempered(0)],
        0.1,
    )
    assert rates["ax"] * rates["by"] == pytest.approx(rates["ay"] * rates["bx"])
    assert 900 * rates["ax"] + 100 * rates["ay"] == pytest.approx(50, abs=0.01)


def rake_reference(
    cells: dict[str, int], targets: list[dict], token_share: float
) -> dict[str, float]:
    """Compute sampling rates by iterative proportional fitting, one axis at a time until convergence."""
    tokens = np.array(list(cells.values()), float)
    weights = np.full(len(cells), token_share)
    max_error = 1.0
    budget = token_share * tokens.sum()
    marginals = [
        (np.array([value in cell for cell in cells]), share)
        for target in targets
        for value, share in target.items()
    ]
    while max_error > 1e-9:
        max_error = 0.0
        for mask, share in marginals:
            current_share = tokens[mask] @ np.minimum(weights[mask], 1) / budget
            weights[mask] *= share / current_share
            max_error = max(max_error, abs(current_share - share))
    return dict(zip(cells, np.minimum(weights, 1)))


def test_raking_converges_on_highly_correlated_axes(spark, caplog):
    cells = {"ax": 1_000_000, "by": 1_000_000, "ay": 2000, "bx": 2000}
    targets = [{"a": 0.502, "b": 0.498}, {"x": 0.498, "y": 0.502}]
    rates = run_raking(spark, cells, targets, 0.1)
    assert (
        rates == pytest.approx(rake_reference(cells, targets, 0.1), abs=2e-4)
        and not caplog.text
    )
    assert rates["ay"] == pytest.approx(0.42, abs=0.01)


def test_three_correlated_axes_with_saturated_cells_match_reference(spark, caplog):
    rng = random.Random(1)
    axes = ("abcd", "klmn", "xy")
    cells = {"".join(cell): rng.randint(500, 3000) for cell in product(*axes)}
    cells |= dict.fromkeys(["akx", "blx", "cmy", "dny"], 400_000)
    factors = {value: rng.choice([0.3, 1, 3]) for value in "abcdxy"}
    factors |= {second: 1 / factors[first] for first, second in zip(*axes[:2])}
    sampled = {
        cell: size * min(0.2 * np.prod([factors[value] for value in cell]), 1)
        for cell, size in cells.items()
    }
    total = sum(sampled.values())
    targets = [
        {
            value: sum(sampled[cell] for cell in cells if value in cell) / total
            for value in axis
        }
        for axis in axes
    ]
    token_share = float(total / sum(cells.values()))
    rates = run_raking(spark, cells, targets, token_share)
    assert rates == pytest.approx(rake_reference(cells, targets, token_share), abs=1e-3)
    assert 1.0 in rates.values() and not caplog.text


def test_distributed_raking_avoids_skew_and_matches_single_task(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr("nameloom.llm.mixing._SWEEPS_AT_A_TIME", 1)
    cell_expr = (
        "array(string(id div 2), if(id % 10 = 0, 'de', NULL), string(id % 2)) AS cell"
    )
    cells_df = spark.range(6000).selectExpr(cell_expr, "1 + id % 7 AS tokens")
    targets = [Tempered(0.5), {"de": 1, None: 4}]
    single_task_rows = rake(cells_df, targets, 0.1, max_sweeps=1).collect()
    distributed_rows = []
    monkeypatch.setattr("nameloom.llm.mixing._CELLS_PER_TASK", 100)
    stages = collect_stage_metrics(
        spark,
        lambda: distributed_rows.extend(
            rake(cells_df, targets, 0.1, max_sweeps=1).collect()
        ),
    )
    actual, expected = (
        {tuple(cell): rate for cell, rate in rows}
        for rows in (distributed_rows, single_task_rows)
    )
    assert len(actual) == 6000 and actual == pytest.approx(expected)
    large_stages = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 3000
    ]
    assert large_stages and all(
        max(rows_per_task) < 0.4 * sum(rows_per_task) for rows_per_task in large_stages
    )


def test_rare_category_is_fully_sampled_and_missing_category_is_ignored(spark, caplog):
    assert run_raking(
        spark, {"a": 1000, "b": 100}, [{"a": 1, "b": 1, "c": 5}], 0.9
    ) == pytest.approx({"a": 0.89, "b": 1.0})
    assert "395 tokens short" in caplog.text


@pytest.mark.parametrize("source", ["letters", None])
def test_single_document_source_does_not_reduce_sample_size(spark, source):
    rows = [
        (n, "web" if n % 5 else "books", "en" if n % 3 else "de", None, 1000)
        for n in range(300)
    ]
    df = make_df(spark, [*rows, (300, source, "en", None, 1)], SCHEMA)
    pdf = mix_to_targets(
        df, {"lang": Tempered(0.7), "source": Tempered(0.5)}, "words"
    ).toPandas()
    expected_tokens = pdf.tokens * pdf.probability
    assert expected_tokens.sum() == pytest.approx(pdf.tokens.sum() / 2)
    assert pdf.probability[pdf.doc_id == 300].tolist() == [1.0]
    assert expected_tokens[pdf.source == "web"].sum() == pytest.approx(
        2 * expected_tokens[pdf.source == "books"].sum()
    )


def test_redistributing_shortfall_can_saturate_other_categories(spark):
    rates = run_raking(
        spark,
        {"a": 10, "b": 220, "c": 770, "d": 1000},
        [{"a": 1, "b": 1, "c": 1, "d": 2}],
        0.5,
    )
    assert rates == pytest.approx({"a": 1.0, "b": 1.0, "c": 1 / 3, "d": 0.77 * 2 / 3})


def test_preserves_sample_size_when_rare_category_exceeds_another_target(spark, caplog):
    rates = run_raking(spark, {"ax": 100, "by": 900}, [Tempered(0), Tempered(1)], 0.5)
    assert (
        rates == pytest.approx({"ax": 1.0, "by": 4 / 9})
        and "off by 10.0 points" in caplog.text
    )


def test_samples_all_eligible_tokens_and_warns_when_under_budget(spark, caplog):
    assert run_raking(
        spark, {"a": 30, "b": 70, "c": 900}, [{"a": 1, "b": 1}], 0.5
    ) == pytest.approx({"a": 1.0, "b": 1.0})
    assert "only 100 of the 500 tokens" in caplog.text


def test_warns_on_conflicting_targets(spark, caplog):
    rates = run_raking(
        spark, {"ax": 500, "by": 500}, [{"a": 9, "b": 1}, {"x": 1, "y": 1}], 0.2
    )
    assert (
        rates == pytest.approx({"ax": 0.2, "by": 0.2}) and "cannot meet" in caplog.text
    )


def test_warns_when_targets_slightly_exceed_small_cell_capacity(spark, caplog):
    cells = {"ax": 1_000_000, "by": 1_000_000, "ay": 2000, "bx": 2000}
    rates = run_raking(
        spark, cells, [{"a": 0.51, "b": 0.49}, {"x": 0.49, "y": 0.51}], 0.1
    )
    assert sum(cells[cell] * rates[cell] for cell in cells) == pytest.approx(200_400)
    assert rates["ay"] > 0.9 and "cannot meet" in caplog.text


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None, None, 10),
        (1, "a", None, None, 10),
        (None, "a", "en", None, None),
        (2, "b", None, None, 20),
    ]
    rows += [(3, "unwanted", None, None, 60), (4, None, None, None, -5)]
    targets = {"lang": Tempered(0.5), "source": {"a": 1, "b": 1, "absent": 1}}
    mixed_df = mix_to_targets(
        with_clashing_columns(make_df(spark, rows, SCHEMA)),
        targets,
        "words",
        token_share=0.2,
    )
    assert_clashing_columns_preserved(mixed_df)
    expected = [
        (1, 10, 0.5),
        (1, 10, 0.5),
        (None, 0, 0.0),
        (2, 20, 0.5),
        (3, 60, 0.0),
        (4, 0, 0.0),
    ]
    assert_rows_equal(mixed_df.select("doc_id", "tokens", "probability"), expected)
    assert mixed_df.where("doc_id = 1").select("sampled").distinct().count() == 1


def test_handles_empty_input(spark):
    assert (
        mix_to_targets(
            make_df(spark, [], SCHEMA), {"source": Tempered(0.5)}, "words"
        ).collect()
        == []
    )


def test_word_counts(spark):
    texts = [
        None,
        "",
        " The\tLicense,\nagain ",
        "sublicensed token",
        "tokens " * 200_000,
    ]
    result_df = make_texts_df(spark, texts).select("doc_id", word_count(F.col("text")))
    assert_rows_equal(result_df, list(enumerate([0, 0, 3, 2, 200_000])))
