"""Test tokenization, URL parsing, sums across partitions and task code serialization."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from nameloom.llm import (
    bpe,
    chosen_path,
    decontamination,
    hard_negatives,
    language,
    main_text,
    page_layouts,
    periodic_runs,
    pseudonyms,
    set_comparison,
    warc_source,
)
from nameloom.llm.addresses import host_suffix, registered_domain, url_host, url_path
from nameloom.llm.totals import sum_over_partitions
from nameloom.llm.words import WordTokenizer, iter_texts, in_chunks
from tests.llm.samples import make_df
from tests.support.compare import assert_rows_equal
from tests.test_shipping import UNPICKLE_WITHOUT_PACKAGE_SCRIPT

SCANNER = WordTokenizer()


@given(
    st.lists(st.text("aAbéÉ1 ,’\n\u0301日本😀", max_size=12), min_size=1, max_size=5)
)
def test_words_and_hashes_map_one_to_one(texts):
    expected_words = [
        regex.findall(r"[日本]|[abé1\u0301]+", text.lower()) for text in texts
    ]
    hashes, offsets = SCANNER.words(texts)
    assert np.diff(offsets).tolist() == list(map(len, expected_words))
    pairs = set(
        zip((word for words in expected_words for word in words), hashes.tolist())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_text_iteration_preserves_content_and_order_and_handles_nulls_and_invalid_utf8():
    texts = ["a" * 100_000, None, "b" * 300_000, "", "c"]
    assert [text for chunk in in_chunks(pa.array(texts)) for text in chunk] == [
        text or "" for text in texts
    ]
    # These bytes are deliberately invalid UTF-8.
    assert list(iter_texts(pa.array([b"a\xffb"]).view(pa.string()))) == ["a\ufffdb"]


def test_parses_url_components(spark):
    expected = [
        (
            "HTTP://Blog.Example.CO.UK/A/b?q=/1#x",
            "blog.example.co.uk",
            "/A/b",
            "example.co.uk",
            "co.uk",
        ),
        (
            "https://me@a.example.org.:8080#top",
            "me@a.example.org.:8080",
            "",
            "example.org",
            "org",
        ),
        ("x://É.de?to=http://other.fr/", "É.de", "", "É.de", "de"),
        ("http://10.0.0.1/a\nb", "10.0.0.1", "/a\nb", "10.0.0.1", ""),
        ("http://localhost/", "localhost", "/", "localhost", ""),
        ("example.org/a", "", "", "", ""),
        (None, "", "", "", ""),
    ]
    urls_df = make_df(spark, expected, "url string")
    host = url_host("url")
    assert_rows_equal(
        urls_df.select(
            "url", host, url_path("url"), registered_domain(host), host_suffix(host)
        ),
        expected,
    )


def test_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 3000, minlength=3000)
                for batch in batches
            ),
            np.zeros(3000),
        )

    assert (
        sum_over_partitions(
            spark.range(9000, numPartitions=5), compute_histogram, (2, 1500)
        )
        == 3
    ).all()


def test_task_code_unpickles_without_package_installed():
    task_code = [
        bpe._Encoder,
        chosen_path._compare_buckets,
        decontamination.BenchmarkIndex,
        hard_negatives._top_k_in_cell,
        language.LanguageIdModel,
        main_text._build_labelled_sequences,
        page_layouts.RandomPageLayout,
        periodic_runs._find_runs_in_batch,
        pseudonyms._pseudonymize_batch,
        set_comparison._compare_blocks,
        warc_source.WarcSource,
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(task_code),
        check=True,
    )
