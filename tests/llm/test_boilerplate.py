"""Test per-site boilerplate removal against a pure-Python reference implementation."""

from collections import Counter

import pytest

from nameloom.llm.addresses import url_host
from nameloom.llm.boilerplate import remove_boilerplate
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id long, source string, text string"


def remove_boilerplate_brute_force(rows, max_ratio):
    pages_per_site = Counter(site for _, site, _ in rows)
    pages_per_line = Counter(
        (site, line)
        for _, site, text in rows
        for line in {raw_line.strip(" \t\r") for raw_line in (text or "").split("\n")}
    )
    boilerplate_keys = {
        key
        for key, count in pages_per_line.items()
        if key[1] and count >= 3 and count / pages_per_site[key[0]] > max_ratio
    }
    for doc_id, site, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if (site, line.strip(" \t\r")) not in boilerplate_keys
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_brute_force_with_skewed_sites_and_edge_cases(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    generator, rows = TextGenerator(2), []
    for doc_id in range(900):
        lines = [
            generator.chance.choice(["{}", " {}\r", ""]).format(generator.text(1))
            for _ in range(doc_id % 9)
        ]
        rows.append(
            (
                doc_id,
                generator.chance.choice(["hot"] * 4 + [None, f"s{doc_id % 40}"]),
                "\n".join(lines),
            )
        )
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows += [
        (None, "hot", None),
        (1, "hot", "th\nth"),
        (1, "hot", "th\nth"),
        *[(2, "wordy", long_text + "\n")] * 3,
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(make_df(spark, rows, SCHEMA)), max_ratio=0.05
    )
    assert_clashing_columns_preserved(cleaned_df)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "removed_lines"),
        list(remove_boilerplate_brute_force(rows, 0.05)),
    )


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    def make_site_rows(host, num_pages, num_with_line):
        return [
            (f"http://{host}/{n}", f"{host} {n}" + "\nshare this" * (n < num_with_line))
            for n in range(num_pages)
        ]

    pages_df = make_df(
        spark,
        make_site_rows("over", 10, 6)
        + make_site_rows("at", 10, 5)
        + make_site_rows("few", 2, 2),
        "url string, text string",
    )
    cleaned_df = remove_boilerplate(pages_df, url_host("url"), max_ratio=0.5)
    assert_rows_equal(
        cleaned_df.groupBy(url_host("url")).sum("removed_lines"),
        [("over", 6), ("at", 0), ("few", 0)],
    )


def test_duplicate_pages_can_be_counted_once(spark):
    rows = [(n, "s", "story\nmenu") for n in range(5)] + [
        (n, "s", f"{n}\nmenu") for n in (5, 6)
    ]
    cleaned_df = remove_boilerplate(
        make_df(spark, rows, SCHEMA), copies_count_once=True
    )
    assert_rows_equal(cleaned_df.select("text"), [("story",)] * 5 + [("5",), ("6",)])


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_df(spark, [], SCHEMA)).collect() == []
