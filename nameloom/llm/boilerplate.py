"""Remove boilerplate lines that repeat across a site's pages, such as menus, bylines and legal notices.

Frequency is computed per site, so a line that is common on one site is kept on sites where it is rare.
The count shuffles only line hashes, after partial aggregation, so even a very large site is
distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.llm.frames import (
    ColumnOrName,
    hashable_columns,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

_TRIM_CHARS = " \t\r"
# Number of hash buckets for each site's boilerplate, so that a lookup scans only a small fraction of it.
_NUM_BUCKETS = 256


def remove_boilerplate(
    pages: DataFrame,
    site: ColumnOrName = "source",
    text: str = "text",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text``, and add a ``removed_lines`` count.

    For crawled pages, pass ``url_host("url")`` as the site. Other lines keep their content and order, and no rows
    are dropped, even if all their text is removed. Null and empty texts are unchanged, with 0 lines removed.
    Texts are never truncated, and empty input gives empty output. An existing ``removed_lines`` column is
    overwritten; all other columns are preserved.
    """
    boilerplate_df = find_boilerplate_lines(
        pages,
        site,
        text,
        max_ratio=max_ratio,
        min_pages=min_pages,
        copies_count_once=copies_count_once,
    )
    # A site has at most 1 / max_ratio times as many hashes as its average page has lines, regardless of page count.
    lookup_df = materialize(
        boilerplate_df.groupBy(
            "site_hash", _hash_bucket(F.col("line_hash")).alias("shelf")
        )
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy("site_hash")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shelf", "hashes"))).alias(
                "shelves"
            ),
            F.sum(8 * F.size("hashes") + 32).alias("list_bytes"),
        )
    )

    def should_keep(line: Column) -> Column:
        line_hash = _line_hash(line)
        is_boilerplate = F.array_contains(
            F.try_element_at("shelves", _hash_bucket(line_hash)), line_hash
        )
        return ~F.coalesce(is_boilerplate, F.lit(False))

    work_df = isolate_columns(pages, site_hash=F.xxhash64(site), text=text)
    cleaned_df = (
        size_aware_join(
            work_df,
            lookup_df,
            "site_hash",
            spread_by=hashable_columns(work_df),
            row_bytes=F.col("list_bytes") + 64,
        )
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("staying", F.filter("lines", should_keep))
    )
    removed_count = F.coalesce(
        F.array_size("lines") - F.array_size("staying"), F.lit(0)
    )
    return restore(
        cleaned_df,
        pages,
        {text: F.array_join("staying", "\n"), "removed_lines": removed_count},
    )


def find_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName = "source",
    text: ColumnOrName = "text",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    copies_count_once: bool = False,
) -> DataFrame:
    """Find the lines that appear on more than ``max_ratio`` of a site's pages.

    Returns ``site_hash``, ``line_hash``, ``pages`` and ``ratio``. A line must also appear on at least ``min_pages``
    pages, otherwise a small site would lose all its text. Texts are split on line feeds, and lines are trimmed
    before comparison and counted once per page. Blank lines and lines at exactly ``max_ratio`` are never boilerplate.

    Rows with a null site are treated as one site. Null and empty texts count as pages. Duplicate rows are all
    counted unless ``copies_count_once`` is set, which deduplicates identical texts within a site so that an
    article fetched many times is not mistaken for boilerplate.
    """
    lines = F.filter(
        F.split(null_to_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(_TRIM_CHARS)) != "",
    )
    hashed_df = pages.select(
        F.xxhash64(site),
        F.xxhash64(text),
        F.array_distinct(F.transform(lines, _line_hash)),
    )
    hashed_df = hashed_df.toDF("site_hash", "text_hash", "hashes")
    # Append a null sentinel to every page so the same aggregation also yields each site's page count.
    exploded_hash = F.explode(F.array_append("hashes", F.lit(None).cast("long"))).alias(
        "line_hash"
    )
    counts_df = materialize(
        (hashed_df.distinct() if copies_count_once else hashed_df)
        .select("site_hash", exploded_hash)
        .groupBy("site_hash", "line_hash")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    totals_df = counts_df.where("line_hash IS NULL").selectExpr(
        "site_hash", "pages AS site_pages"
    )
    ratios_df = size_aware_join(
        counts_df.where("line_hash IS NOT NULL"),
        totals_df,
        "site_hash",
        spread_by=["line_hash"],
    )
    ratios_df = ratios_df.selectExpr(
        "site_hash", "line_hash", "pages", "pages / site_pages AS ratio"
    )
    return ratios_df.where(ratios_df.ratio > max_ratio)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _hash_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))
