"""Tests for the WARC format, the WARC data source and page archiving. All records are synthetic."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from nameloom.llm import warc_source
from nameloom.llm.archiving import read_archive_index, build_warc_records
from nameloom.llm.tables import SCHEMAS
from nameloom.llm.warc_format import (
    CorruptArchiveError,
    NestedArchiveError,
    encode_record,
    read_range,
    read_records,
)
from nameloom.llm.warc_source import WarcReader, read_warc, make_warc_source, write_warc
from tests.llm.samples import make_df, with_clashing_columns
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_executed_plan

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
RANDOM_BYTES = random.Random(0).randbytes(200_000)
HTTP_RESPONSE_HEADERS = {"Content-Type": "application/http; msgtype=response"}
NESTED_RECORD = encode_record(
    {"WARC-Type": "resource"}, b"a record inside a payload", None
)
RECORDS = [
    ({"WARC-Type": "warcinfo", "WARC-Date": "2024-05-01T12:00:00Z"}, b"", b""),
    (
        {"WARC-Type": "response", **HTTP_RESPONSE_HEADERS},
        b"HTTP/1.1 404 No\r\nContent-Type: a/b\r\n\r\n" + RANDOM_BYTES,
        RANDOM_BYTES,
    ),
    (
        {"WARC-Type": "resource", "WARC-Target-URI": "http://é.example/"},
        b"\r\n" + NESTED_RECORD,
        b"\r\n" + NESTED_RECORD,
    ),
    (
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "http://b.example/",
            **HTTP_RESPONSE_HEADERS,
        },
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
        b"abc",
    ),
]
UNCOMPRESSED_RECORDS = [
    encode_record(headers, block, None) for headers, block, _ in RECORDS
]
ARCHIVES = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "members with lengths": b"".join(
        encode_record(headers, block, 3) for headers, block, _ in RECORDS
    ),
    "members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (3,), (0, 2), ()])
def test_reads_any_subset_of_payloads(kind, wanted):
    records = read_records(io.BytesIO(ARCHIVES[kind]))
    actual = [
        record.payload if i in wanted else None for i, record in enumerate(records)
    ]
    assert actual == [
        payload if i in wanted else None for i, (_, _, payload) in enumerate(RECORDS)
    ]


def test_written_members_are_valid_gzip_and_readable_by_offset():
    archive = ARCHIVES["members with lengths"]
    assert gzip.decompress(archive) == ARCHIVES["plain"]
    offset = [record.offset for record in read_records(io.BytesIO(archive))][3]
    assert next(read_records(io.BytesIO(archive[offset:]))).payload == b"abc"


def test_payload_is_decompressed_lazily():
    # Deliberately corrupt the middle of the large payload.
    archive = (
        ARCHIVES["members with lengths"][:100_000]
        + bytes(50)
        + ARCHIVES["members with lengths"][100_050:]
    )
    assert len(list(read_records(io.BytesIO(archive)))) == 4
    with pytest.raises(CorruptArchiveError):
        [record.payload for record in read_records(io.BytesIO(archive))]


@pytest.mark.parametrize("kind", ARCHIVES)
def test_truncated_file_raises(kind):
    with pytest.raises(CorruptArchiveError, match="ends inside"):
        list(read_records(io.BytesIO(ARCHIVES[kind][:50_000])))


def read_in_ranges(archive: bytes, split_offsets) -> list[tuple[int, bytes]]:
    ranges = pairwise([0, *split_offsets, len(archive)])
    return [
        (record.offset, record.payload)
        for bounds in ranges
        for record in read_range(io.BytesIO(archive), *bounds)
    ]


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("size", [7, 100, 70_000])
def test_reads_each_record_once_for_any_split_size(kind, size):
    actual = read_in_ranges(ARCHIVES[kind], range(size, len(ARCHIVES[kind]), size))
    assert [payload for _, payload in actual] == [payload for _, _, payload in RECORDS]


@pytest.mark.parametrize("compression", [None, 0])
def test_nested_archive_is_not_parsed_as_records_at_any_split_offset(compression):
    # Level 0 stores the nested gzip members verbatim, as any level does when they are incompressible.
    nested = encode_record({"WARC-Type": "resource"}, b"inner", compression) * 3
    padding = b"" if compression is None else gzip.compress(b"")
    archive = padding.join(
        encode_record({}, block, compression)
        for block in (nested, b"WARC/1.1\r\n", b"", nested)
    )
    expected = read_in_ranges(archive, [])
    assert len(expected) == 4 and all(
        read_in_ranges(archive, [offset]) == expected
        for offset in range(1, len(archive))
    )


def test_split_inside_long_nested_archive_raises(monkeypatch):
    monkeypatch.setattr("nameloom.llm.warc_format._TRIAL_BYTES", 200)
    for suffix in (b"", UNCOMPRESSED_RECORDS[0]):
        with pytest.raises(NestedArchiveError, match="split=false"):
            read_in_ranges(encode_record({}, NESTED_RECORD * 20, None) + suffix, [100])


def test_large_file_is_split_across_tasks(spark, tmp_path):
    blocks = [
        RANDOM_BYTES[start : start + 500] for start in range(0, len(RANDOM_BYTES), 500)
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(encode_record({}, block, None)) for block in blocks)
    )
    for split, num_tasks in ((True, 8), (False, 1)):
        records_df = read_warc(
            spark, tmp_path, ["payload"], partition_bytes=28_000, split=split
        )
        rows = records_df.selectExpr(
            "payload", "spark_partition_id() AS task"
        ).collect()
        assert (
            sorted(row.payload for row in rows) == sorted(blocks)
            and len({row.task for row in rows}) == num_tasks
        )


def test_reader_balances_partitions_and_pushes_down_only_header_filters(tmp_path):
    for i, size in enumerate([90, 50, 40, 30, 30, 30]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    (tmp_path / "unfinished.warc.gz.open").write_bytes(bytes(500))
    reader = WarcReader(
        StructType(), {"path": f"file://{tmp_path}", "partition_bytes": "100"}
    )
    assert sorted(len(partition.value) for partition in reader.partitions()) == [
        1,
        2,
        3,
    ]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    for kind, archive in ARCHIVES.items():
        (tmp_path / f"{kind}.warc{'' if kind == 'plain' else '.gz'}").write_bytes(
            archive
        )
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, tmp_path, min_partitions=2).toArrow()
    )
    assert unfiltered_df.count() == 16
    for condition in [
        "record_type IN ('response', 'resource') AND NOT startswith(target_uri, 'http://b') AND content_length > 3",
        "http_status >= 400 AND http_content_type LIKE '%/b' AND target_uri IS NULL",
        "date = timestamp'2024-05-01 12:00:00Z' AND record_type != 'request'",
    ]:
        assert unfiltered_df.where(condition).count() == 4
        pushdown_df = read_warc(spark, tmp_path, where=condition, min_partitions=2)
        assert_rows_equal(pushdown_df, unfiltered_df.where(condition))
        assert get_executed_plan(pushdown_df).count(" Filter ") == 1


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ARCHIVES["plain"])
    records_df = read_warc(
        spark, tmp_path, ["record_type"], where="record_type != 'warcinfo'"
    )
    assert (
        records_df.where("record_type = 'response'")
        .union(records_df.where("record_type = 'resource'"))
        .count()
        == 3
    )
    assert records_df.count() == 3


def test_corrupt_file_fails_read_unless_skip_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(ARCHIVES["plain"][:50_000])
    with pytest.raises(Exception, match="cut.warc: the file ends inside a record"):
        read_warc(spark, tmp_path).collect()
    assert_rows_equal(
        read_warc(spark, tmp_path, ["record_type", "payload"], on_damage="skip"),
        [("warcinfo", b"")],
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, like_a_cluster
):
    html_100_bytes = "é" * 50
    short_html = "x" * 99
    large_html = "WARC/1.1\r\n\r\n" * 200_000
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "u", short_html),
        (4, "u", short_html),
        (5, "a\r\nWARC-Type: b", large_html),
    ]
    pages += [
        (6, "u", html_100_bytes),
        (6, "u", html_100_bytes),
        (None, "u", html_100_bytes),
        *((i, "v", html_100_bytes) for i in range(7, 300)),
    ]
    write_warc(
        build_warc_records(
            with_clashing_columns(make_df(spark, pages, SCHEMAS["pages"])), NOON
        ),
        tmp_path,
        file_bytes=5_000,
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == html_100_bytes and page_id != 6
        type_and_reference = ("revisit", 6) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
            True,
        )

    assert_rows_equal(
        read_archive_index(spark, tmp_path).drop("url"),
        [build_expected_row(*page) for page in pages],
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(html_100_bytes.encode()) == 2
        and b"WARC-Date: 2024-05-01T12:00:00Z" in content
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) > 13


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(
        build_warc_records(make_df(spark, [], SCHEMAS["pages"]), NOON), tmp_path / "new"
    )
    assert read_archive_index(spark, tmp_path / "new").collect() == []


def test_path_resolution_matches_spark(spark, monkeypatch):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    # Dummy cluster address; no connection is made.
    hadoop_conf.set("fs.defaultFS", "hdfs://localhost:8020")
    try:
        source_cls = make_warc_source(spark)
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    monkeypatch.setattr(
        warc_source.fs, "FileSystem", SimpleNamespace(from_uri=lambda uri: (None, uri))
    )
    expected = {
        "/crawl/a b": "hdfs://localhost:8020/crawl/a%20b",
        "hdfs:///crawl/": "hdfs://localhost:8020/crawl",
        "crawl": f"{source_cls.working_folder}/crawl",
        "s3a://bucket/crawl": "s3://bucket/crawl",
        "file:/mnt/a b": "/mnt/a b",
    }
    assert source_cls.working_folder.startswith("hdfs://localhost:8020/user/")
    assert {
        path: warc_source._resolve_filesystem(
            source_cls({"path": path}).options["path"]
        )[1]
        for path in expected
    } == expected


def test_interrupted_commit_and_uncommitted_attempt_expose_no_records(spark, tmp_path):
    writer = make_warc_source(spark)({"path": str(tmp_path)}).writer(
        StructType(), overwrite=False
    )
    batches = (
        pa.record_batch({"block": [block], "date": [NOON]})
        for block in (b"1", b"2", b"2")
    )
    first_message, second_message, _ = (writer.write([batch]) for batch in batches)
    with pytest.raises(AttributeError):
        writer.commit([first_message, None, second_message])
    assert read_warc(spark, tmp_path).isEmpty()

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.warc.gz")}
    writer.commit([first_message, second_message])
    assert_rows_equal(read_warc(spark, tmp_path, ["payload"]), [(b"1",), (b"2",)])
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    (tmp_path / first_message.names[0]).unlink()
    with pytest.raises(Exception, match="1 files of a finished write are missing"):
        read_warc(spark, tmp_path).collect()
