"""Build WARC records with deduplicated payloads, and index the contents of WARC archives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom.llm.frames import ColumnOrName, column, null_to_empty
from nameloom.llm.warc_source import read_warc
from nameloom.operators.joins import salted_join, size_aware_join
from nameloom.sources.scratch import materialize

PAGE_ID_HEADER = "X-Page-ID"

_DIGEST_PREFIX = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def build_warc_records(
    pages: DataFrame,
    captured_at: datetime,
    page_id: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Build one record per page for ``write_warc``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and its duplicates become revisit records that refer to it. Smaller payloads take less space than a
    reference, so they are always stored as responses.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Duplicate rows with the same id and URL as the response are also stored as responses.
    """
    payloads_df = pages.select(
        column(page_id).cast("long").alias("id"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        null_to_empty(html).cast("binary").alias("payload"),
        F.lit(captured_at).alias("date"),
    ).withColumns(
        {
            "digest": F.sha2("payload", 256),
            "page": F.expr("struct(id IS NULL AS unnamed, id, xxhash64(url) AS url)"),
        }
    )
    duplicates_df = materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX),
        F.length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    return size_aware_join(
        payloads_df, duplicates_df, "digest", spread_by=["page"], row_bytes=192
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "date",
        F.create_map(
            F.lit(PAGE_ID_HEADER),
            F.col("id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, _REVISIT_PROFILE),
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """List every response and revisit record under ``path``, with the size and SHA-256 of its full payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page id
    of the response a revisit refers to), ``url``, and ``intact`` (whether the header digest matches the bytes read).
    A revisit whose response is missing has a null size and digest, and ``intact`` is false.
    """
    common_columns = ["record_type", "target_uri", "payload_digest", "headers"]
    metadata_columns = [
        F.try_element_at("headers", F.lit(PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id"),
        "record_type",
        F.col("target_uri").alias("url"),
        F.col("payload_digest").alias("stated"),
    ]
    responses_df = read_warc(
        spark,
        path,
        [*common_columns, "record_id", "payload"],
        where="record_type = 'response'",
    )
    payload_stats = F.length("payload").cast("long").alias("payload_bytes"), F.sha2(
        "payload", 256
    ).alias("payload_digest")
    responses_df = materialize(
        responses_df.select(*metadata_columns, "record_id", *payload_stats)
    )
    revisits_df = read_warc(
        spark, path, [*common_columns, "refers_to"], where="record_type = 'revisit'"
    )
    revisits_df = materialize(
        revisits_df.select(*metadata_columns, F.col("refers_to").alias("record_id"))
    )
    originals_df = responses_df.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    originals_df = originals_df.dropDuplicates(["record_id"])
    resolved_df = salted_join(
        revisits_df, originals_df, "record_id", spread_by=["page_id", "url"]
    )
    is_intact = F.col("stated").eqNullSafe(
        F.concat(F.lit(_DIGEST_PREFIX), "payload_digest")
    ) & F.isnotnull("stated")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        is_intact.alias("intact"),
    )


def _record_id(page_col: str) -> Column:
    """Build a deterministic name-based UUID, so task retries are idempotent and revisits can reference responses."""
    md5_hex = F.md5(
        F.concat(F.to_json(page_col), "digest", F.unix_micros("date").cast("string"))
    )
    return F.regexp_replace(
        md5_hex, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
