"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``, implemented as a Python data source.

The reader splits large files into byte ranges and bin-packs those ranges and the small files into evenly
sized partitions. Filters on header columns are pushed down and evaluated as soon as a record's headers are
parsed. If a record is filtered out or its payload is not selected, its block is never decoded. It is skipped
with a seek in uncompressed files and in gzip members that declare their length (as those written here do),
and is decompressed and discarded in other gzip files.

Writes never move data files. They commit with one small manifest, and readers ignore the files until it lists them.

Paths are resolved as Spark resolves them and opened with PyArrow's file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import heapq
import io
import math
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise, starmap
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.warc_format import (
    CorruptArchiveError,
    NestedArchiveError,
    Record,
    encode_record,
    read_range,
)
from nameloom.sources.files import HadoopFolder

register_pickle_by_value(__name__)

# Columns that map directly to a WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "date": "timestamp",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "file": "string",
    "offset": "bigint",
}

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
_URI = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?=/))?(?://(?P<authority>[^/]*))?(?P<path>.*)",
    re.S,
)
_MANAGED_ARCHIVE_NAME = re.compile(r"listed-[0-9a-f]{32}\.warc(?:\.gz)?")
_MANIFEST_NAME = re.compile(r"_manifest-[0-9a-f]{32}")

_BATCH_BYTES = 8 << 20
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources.

    Spark 4.1 caches the filters last pushed down to a loaded Python source and applies them to later scans
    of the same DataFrame. Reload the source for each filter, or use ``read_warc``, whose result is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(make_warc_source(spark))


def make_warc_source(spark: SparkSession) -> type[WarcSource]:
    """Create a data source class that resolves paths without a scheme against the session's default file system."""

    class SessionWarcSource(WarcSource):
        working_folder = HadoopFolder(spark, ".").uri()

    return SessionWarcSource


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the selected ``COLUMNS`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    ``where`` is a predicate on those columns, and its comparisons with literals are pushed down to the reader.
    Spark does not push column pruning down to Python sources, so omit ``payload`` here if it is not needed.
    Missing headers are null, and the keys of both map columns are lowercase. A directory without archives
    returns no rows. A corrupt file fails the read unless ``on_damage="skip"`` is set, which continues with
    the next file or range. Each partition holds about ``partition_bytes``, and larger files are split to that size.
    The read fails if a split lands inside a payload that is itself a multi-megabyte archive; use ``split=False``
    to read each file whole.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    records = reader.options(
        **{"min_partitions": spark.sparkContext.defaultParallelism, **options}
    ).load(str(path))
    # The last filter is a pushdown barrier, so every scan of the result pushes down the same filters.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append archives to a directory, one record per row. ``read_warc`` sees all of them or, if the write fails, none.

    ``records`` must have ``block`` and ``date`` columns, and may have any of the ``HEADER_COLUMNS`` and a map of
    additional ``headers``. Null headers are omitted and a null block is written as empty. The writer rolls over to
    a new file once the current one reaches ``file_bytes``. ``compression`` is a gzip level or ``none``.
    """
    register(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(str(path))


class WarcSource(datasource.DataSource):
    """WARC data source. See ``read_warc`` and ``write_warc`` for the columns and options."""

    working_folder = "file:/"

    def __init__(self, options):
        super().__init__(
            {**options, "path": _qualify_path(options["path"], self.working_folder)}
        )

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions and reads the records that match the pushed-down filters."""

    def __init__(self, schema: StructType, options):
        self._schema, self._options = schema, options
        self._filters: list[tuple[str, datasource.Filter]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported = []
        for predicate in filters:
            base_filter = (
                predicate.child if isinstance(predicate, datasource.Not) else predicate
            )
            name = ".".join(base_filter.attribute)
            is_supported = type(base_filter) in (
                *_FILTER_OPERATORS,
                datasource.IsNull,
                datasource.IsNotNull,
            )
            if (
                is_supported
                and name != "file"
                and COLUMNS.get(name) in ("string", "timestamp", "int", "bigint")
            ):
                self._filters.append((name, predicate))
            else:
                unsupported.append(predicate)
        # Evaluate HTTP filters last: the HTTP head is inside the block, so parse it only if the WARC headers match.
        self._filters.sort(key=lambda entry: entry[0].startswith("http_"))
        return unsupported

    def partitions(self) -> list[datasource.InputPartition]:
        files = self._files()
        target_bytes = int(self._options.get("partition_bytes", 128 << 20))
        ranges = [
            (file.path, start, end)
            for file in files
            for start, end in self._cut(file.size, target_bytes)
        ]
        partitions_by_size = math.ceil(sum(file.size for file in files) / target_bytes)
        num_partitions = max(
            min(
                max(partitions_by_size, int(self._options.get("min_partitions", 1))),
                len(ranges),
            ),
            1,
        )
        partition_heap = [(0, index, []) for index in range(num_partitions)]
        for path, start, end in sorted(
            ranges, key=lambda split: (split[1] - split[2], split)
        ):
            size, index, assigned_ranges = partition_heap[0]
            assigned_ranges.append((path, start, end))
            heapq.heapreplace(
                partition_heap, (size + end - start, index, assigned_ranges)
            )
        return [
            datasource.InputPartition(assigned_ranges)
            for _, _, assigned_ranges in partition_heap
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(starmap(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 2048
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, root = _resolve_filesystem(self._options["path"])
        if (info := filesystem.get_file_info(root)).is_file:
            return [info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        files_by_path = {file.path: file for file in entries if file.is_file}
        manifests = (
            path
            for path, file in files_by_path.items()
            if _MANIFEST_NAME.fullmatch(file.base_name)
        )
        committed = {
            path
            for manifest in manifests
            for path in _read_manifest(filesystem, manifest)
        }
        if (missing := committed - files_by_path.keys()) and self._options.get(
            "on_damage", "fail"
        ) != "skip":
            raise CorruptArchiveError(
                f"{len(missing)} files of a finished write are missing, among them {min(missing)}"
            )
        archives = (
            file
            for path, file in files_by_path.items()
            if path.endswith((".warc", ".warc.gz"))
        )
        return [
            file
            for file in archives
            if file.path in committed
            or not _MANAGED_ARCHIVE_NAME.fullmatch(file.base_name)
        ]

    def _cut(self, size: int, target_bytes: int) -> Iterator[tuple[int, int]]:
        num_splits = (
            max(round(size / target_bytes), 1)
            if self._options.get("split", "true").lower() == "true"
            else 1
        )
        return pairwise(size * index // num_splits for index in range(num_splits + 1))

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        extractors = {**_FIELD_EXTRACTORS, "file": lambda _: path}
        projection = [(name, extractors[name]) for name in self._schema.names]
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                for record in read_range(file, start, end):
                    if all(
                        _holds(predicate, extractors[name](record))
                        for name, predicate in self._filters
                    ):
                        yield {name: extract(record) for name, extract in projection}
        except NestedArchiveError as error:
            raise NestedArchiveError(f"{path}: {error}") from error
        except CorruptArchiveError as error:
            if self._options.get("on_damage", "fail") != "skip":
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes archives and makes those from accepted task attempts visible by committing a manifest."""

    def __init__(self, options):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        level = options.get("compression", "3")
        self._compression = None if level == "none" else int(level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"listed-{uuid.uuid4().hex}.warc{'' if self._compression is None else '.gz'}"
            )
            with filesystem.open_output_stream(
                f"{root}/{file_names[-1]}", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        manifest_path = f"{root}/_manifest-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(f"{manifest_path}.draft", None) as temp_file:
            for message in messages:
                temp_file.write("".join(f"{name}\n" for name in message.names).encode())
        filesystem.move(f"{manifest_path}.draft", manifest_path)

    def _encode(self, row: dict) -> bytes:
        headers = {header: row.get(name) for name, header in HEADER_COLUMNS.items()}
        headers["WARC-Date"] = row["date"] and row["date"].astimezone(
            UTC
        ).isoformat().replace("+00:00", "Z")
        headers.update(row.get("headers") or ())
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        return encode_record(non_null_headers, row["block"] or b"", self._compression)


def _qualify_path(path: str, working_dir: str) -> str:
    """Qualify a path as Hadoop does, filling in a missing scheme, authority or base directory."""
    parsed = _URI.fullmatch(path)
    default = _URI.fullmatch(working_dir)
    scheme = parsed["scheme"] or default["scheme"]
    authority = (
        parsed["authority"]
        or (scheme == default["scheme"] and default["authority"])
        or ""
    )
    return f"{scheme}://{authority}{posixpath.normpath(posixpath.join(default['path'], parsed['path'] or '/'))}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a qualified URI and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def _read_manifest(filesystem: fs.FileSystem, manifest_path: str) -> list[str]:
    with filesystem.open_input_stream(manifest_path) as stream:
        return [
            f"{posixpath.dirname(manifest_path)}/{name}"
            for name in stream.read().decode().split()
        ]


def _holds(predicate: datasource.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _holds(predicate.child, value)
        return None if child_result is None else not child_result
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _header_getter(name: str) -> Callable[[Record], str | None]:
    return lambda record: record.headers.get(name)


def _parse_date(record: Record) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(record.headers.get("warc-date", ""))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_http_status(record: Record) -> int | None:
    version, _, rest = record.http_head[0].partition(" ")
    return (
        int(rest[:3]) if version.startswith("HTTP/") and rest[:3].isdecimal() else None
    )


_FIELD_EXTRACTORS: dict[str, Callable[[Record], object]] = {
    **{name: _header_getter(header.lower()) for name, header in HEADER_COLUMNS.items()},
    **{
        name: operator.attrgetter(name)
        for name in ("content_length", "headers", "payload", "offset")
    },
    "date": _parse_date,
    "http_status": _parse_http_status,
    "http_content_type": lambda record: record.http_head[1].get("content-type"),
    "http_headers": lambda record: record.http_head[1],
}
