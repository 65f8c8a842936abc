"""Test the corpus jobs end to end on the sample tables."""

import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from nameloom.llm import jobs
from nameloom.llm.__main__ import main
from nameloom.llm.plain_sql import get_job_sql
from nameloom.llm.tables import SCHEMAS
from tests.support.compare import assert_rows_equal, collect_dicts


@pytest.fixture(scope="module")
def folder(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


def table(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "job",
    [jobs.exact_duplicates, jobs.archived_pages, jobs.documents_without_boilerplate],
)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(get_job_sql(job.__name__)).to_arrow_table()
    result_df = job(spark, folder)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())


def test_pseudonymization_replaces_pii_using_configured_key(spark, configure, folder):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b4\d{15}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b"
    )
    original_texts = {row["doc_id"]: row["text"] for row in table(folder, "documents")}
    default_key_rows = collect_dicts(jobs.pseudonymized_documents(spark, folder))
    # Dummy key, used only in this test.
    configure({jobs.SECRET_CONFIG_KEY: "0123456789abcdef"})
    configured_key_rows = collect_dicts(jobs.pseudonymized_documents(spark, folder))
    assert configured_key_rows != default_key_rows
    for row in configured_key_rows:
        pii_values = pii_pattern.findall(original_texts[row["doc_id"]])
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == original_texts[row["doc_id"]]


def test_identifies_language_of_documents_and_pages(spark, folder):
    predictions = {
        (row["doc_id"], row["page_id"]): row
        for row in collect_dicts(jobs.identified_languages(spark, folder))
    }
    expected = {
        (row["doc_id"], None): row["lang"] for row in table(folder, "documents")
    }
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3]
        for row in table(folder, "pages")
    }
    assert predictions.keys() == expected.keys()
    assert sum(
        predictions[key]["kept"] and predictions[key]["language"] == expected[key]
        for key in expected
    ) > 0.98 * len(expected)


def test_every_url_gets_verdict_and_label_based_reputation(spark, folder):
    verdicts = collect_dicts(jobs.url_verdicts(spark, folder))
    assert list(verdicts[0])[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert len(verdicts) == len(table(folder, "pages")) and {
        row["verdict"] for row in verdicts
    } == {"allow", "block"}
    assert all(0 <= row["bad_rate_bound"] < row["bad_rate"] < 0.45 for row in verdicts)


def test_flags_documents_containing_benchmark_items(spark, folder):
    items = [row["text"] for row in table(folder, "benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in table(folder, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, folder)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= len(expected_ids) + 2
    )


def test_extracted_main_text_matches_article_element(spark, folder):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in table(folder, "pages")
    ]
    assert_rows_equal(jobs.page_texts(spark, folder), expected)


def test_training_mix_samples_half_the_tokens_and_upweights_rare_languages(
    spark, folder
):
    mix_pdf = jobs.training_mix(spark, folder).toPandas()
    expected_tokens = mix_pdf.tokens * mix_pdf.probability
    assert expected_tokens.sum() == pytest.approx(mix_pdf.tokens.sum() / 2, rel=1e-3)
    sampling_rates = (
        expected_tokens.groupby(mix_pdf.lang).sum()
        / mix_pdf.tokens.groupby(mix_pdf.lang).sum()
    )
    assert sampling_rates.idxmin() == "en"


def test_cli_writes_job_output(spark, folder, tmp_path):
    main(
        ["exact_duplicates", "--source", folder, "--output", str(tmp_path / "out")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        table(folder, "documents")
    )
