"""A directory of versioned Parquet tables that remain readable during writes and after failed writes.

Each write goes to a new directory. Once it completes, a small version file listing the table's data directories
is committed, followed by the SQL definitions for external clients. Data is never overwritten or moved, so reads
see a consistent snapshot unless their version expires mid-read. Writes use optimistic concurrency: if two writers
start from the same version, the second to commit fails with ``WriteConflict``.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nameloom.sources.definitions import DIALECTS, Dialect
from nameloom.sources.files import HadoopFolder
from nameloom.sources.scratch import collect_bounded, materialize, new_scratch_path
from nameloom.sources.versions import (
    ExpiredVersionError,
    VersionLog,
    MissingTable,
    Table,
    TableVersion,
    WriteConflict,
)

RUN_COLUMN = "run_no"
SQL_DEFINITIONS_DIR = "_sql"

# Partition column identifying a write directory: <compaction level>-<target version>-<random hex>.
_WRITE_ID_COLUMN = "write_id"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"{_WRITE_ID_COLUMN}=(?P<level>\d+)-(?:(?P<number>\d+)-)?[0-9a-f]{{32}}"
)
_COMPACTED_TOGETHER = 16
_LARGE_FOLDER_BYTES = 128 << 20

# Computes a version's metadata (``notes``) from the newly written rows.
MetadataFn = Callable[[DataFrame], Mapping]


@dataclass(frozen=True)
class Retention:
    """Retain the latest ``keep`` versions of a table, plus any superseded within the ``grace`` period."""

    keep: int = 2
    grace: timedelta = timedelta(0)

    def __post_init__(self):
        if self.keep < 1:
            raise ValueError("at least the current version must be kept")


class UnreferencedPath(NamedTuple):
    """A directory or version file that no retained version needs. ``own`` is true if this ``Dataset`` wrote it."""

    table_name: str
    path: str
    own: bool


class Dataset:
    """A collection of tables under ``root``, which defaults to a new directory in the shared scratch space.

    Each commit records ``writer`` as its author, defaulting to the Spark application ID.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, writer: str | None = None
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "dataset")
        )
        self.writer = writer or spark.sparkContext.applicationId
        self.folder = HadoopFolder(spark, self.root)
        self._failed_writes: set[str] = set()

    def path(self, table: Table) -> str:
        """Return the directory containing all versions of the table."""
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._latest(table.name) is not None

    def tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        table_names = (name for name in self.folder.names() if not name.startswith("_"))
        return [version.table for version in map(self._latest, table_names) if version]

    def version(self, table: Table, version_number: int | None = None) -> TableVersion:
        """Return the requested version, or the current one by default. Raise if it is missing or expired."""
        if version_number is not None:
            version_log = VersionLog(self.folder, table.name)
            if version_number < version_log.oldest():
                raise ExpiredVersionError(
                    f"version {version_number} of {table.name} in {self.root} has expired"
                )
            return version_log.read(version_number)
        if version := self._latest(table.name):
            return version
        raise MissingTable(f"there is no complete table {table.name} in {self.root}")

    def read(self, table: Table, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the current version or a retained one, unaffected by later commits."""
        return self.rows_of(self.version(table, version_number))

    def rows_of(self, version: TableVersion) -> DataFrame:
        """Read a freshly resolved version without checking whether it has expired."""
        df = self._scan(version, version.folders).drop(_WRITE_ID_COLUMN)
        table = version.table
        return (
            df.groupBy(*table.merge_by).agg(*map(F.expr, table.merge_with))
            if table.merge_by
            else df
        )

    def stored_rows(self, table: Table) -> DataFrame:
        """Read all of the table's data files, including those of earlier versions and uncommitted writes."""
        return self._scan(self.version(table), list(self._write_folders(table))).drop(
            _WRITE_ID_COLUMN
        )

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(table) and not self.read(table).isEmpty()

    def last_run(self, table: Table) -> int:
        """Return the run number of the last append, or 0 if there is none."""
        return self.version(table).last_run

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that would otherwise be evaluated more than once, as in a sorted write."""
        return materialize(df, compression=self._codec())

    def create(self, table: Table, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._claim(table)
            fields = (
                StructType.fromDDL(schema)
                if isinstance(schema, str)
                else StructType(list(schema))
            )
            self._commit(
                TableVersion(
                    table,
                    fields.add(RUN_COLUMN, "integer") if table.appendable else fields,
                    1,
                )
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        last_run: int = 1,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table with ``df``. For appendable tables, a missing run column defaults to ``last_run``."""
        self._claim(table)
        self._replace(self._latest(table.name), table, df, last_run, notes or {})

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def update(self, table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform`` applied to its rows. The result must conform to the table schema."""
        version = self.version(table)
        self._replace(
            version,
            table,
            _conform_to_schema(transform(self.rows_of(version)), version.schema),
            1,
            {},
        )

    def append(
        self,
        target: Table | TableVersion,
        df: DataFrame,
        run_no: int | None = None,
        notes: Mapping | MetadataFn | None = None,
    ) -> None:
        """Atomically append ``df`` as one run. This is a no-op if ``run_no`` is already committed.

        If ``df`` was derived from a version, pass it as ``target`` so the append fails if that version is stale.
        The table is then compacted if needed, which keeps the directory count low despite frequent appends.
        ``notes`` may be a callable, which receives the new rows, read back from storage before the commit.
        """
        version = target if isinstance(target, TableVersion) else self.version(target)
        if not version.table.appendable:
            raise ValueError(f"table {version.table.name} is not appendable")
        run_no = run_no or version.last_run + 1
        if run_no > version.last_run:
            df = _conform_to_schema(df, version.schema).withColumn(
                RUN_COLUMN, F.lit(run_no)
            )
            next_version = replace(version, number=version.number + 1, last_run=run_no)
            if callable(notes):
                self._write(next_version, df, notes_from=notes)
            else:
                self._write(replace(next_version, notes=notes or {}), df)
            # The run is already committed. If compaction hits a write conflict, the next append retries it.
            with suppress(WriteConflict):
                self.compact(version.table)

    def retract(
        self, table: Table, condition: Column, notes: Mapping | None = None
    ) -> None:
        """Delete rows matching ``condition``, rewriting only the directories that contain them."""
        version = self.version(table)
        write_ids_df = (
            self._scan(version, version.folders)
            .where(condition)
            .select(_WRITE_ID_COLUMN)
            .distinct()
        )
        if affected_dirs := [
            f"{_WRITE_ID_COLUMN}={write_id}"
            for (write_id,) in collect_bounded(
                write_ids_df, "folders", len(version.folders)
            )
        ]:
            remaining_df = (
                self._scan(version, affected_dirs)
                .where(~condition.eqNullSafe(True))
                .drop(_WRITE_ID_COLUMN)
            )
            unchanged_dirs = tuple(
                name for name in version.folders if name not in affected_dirs
            )
            self._write(
                replace(
                    version,
                    number=version.number + 1,
                    folders=unchanged_dirs,
                    notes=notes or {},
                ),
                remaining_df,
            )

    def compact(self, table: Table) -> None:
        """Merge the most recent directories, repeating while at least sixteen share a compaction level.

        This keeps both the directory count and write amplification logarithmic in the number of runs.
        A large directory that exceeds all the others combined, such as an initial load, is not rewritten.
        """
        while (version := self.version(table)).folders:
            level = _get_compaction_level(version.folders[-1])
            candidate_dirs = list(
                takewhile(
                    lambda name: _get_compaction_level(name) <= level,
                    reversed(version.folders),
                )
            )
            if (
                sum(_get_compaction_level(name) == level for name in candidate_dirs)
                < _COMPACTED_TOGETHER
            ):
                return
            sizes = {
                name: self.folder.size(f"{table.name}/{name}")
                for name in candidate_dirs
            }
            dirs_to_compact = [
                name
                for name in candidate_dirs
                if sizes[name] <= max(sum(sizes.values()) / 2, _LARGE_FOLDER_BYTES)
            ]
            unchanged_dirs = tuple(
                name for name in version.folders if name not in dirs_to_compact
            )
            df, table = (
                self._scan(version, dirs_to_compact).drop(_WRITE_ID_COLUMN),
                version.table,
            )
            if table.merge_by:
                df = df.groupBy(*table.merge_by).agg(
                    *map(F.expr, table.merge_with), F.max(RUN_COLUMN).alias(RUN_COLUMN)
                )
            self._write(
                replace(version, number=version.number + 1, folders=unchanged_dirs),
                df,
                level + 1,
            )

    def define_view(self, name: str, build_query: Callable[[Dialect], str]) -> None:
        """Publish a non-materialized view in each SQL dialect, from a query that references tables by name."""
        for dialect in DIALECTS:
            definition = dialect.view(name, build_query(dialect))
            self.folder.replace_text(
                f"{SQL_DEFINITIONS_DIR}/{dialect.name}/views/{name}.sql", definition
            )

    def expire(self, table: Table, retention: Retention) -> list[UnreferencedPath]:
        """Expire versions outside ``retention`` and return the paths orphaned by expiry or failed writes.

        Only paths written by this instance are deleted. The rest are safe to delete at any time, but that is left
        to the storage owner. Writes that could still commit are neither deleted nor returned.
        """
        version_log = VersionLog(self.folder, table.name)
        retained = [self.version(table)]
        oldest_number = version_log.oldest()
        grace_cutoff = time.time() - retention.grace.total_seconds()
        while retained[-1].number > oldest_number and (
            len(retained) < retention.keep or retained[-1].published_at > grace_cutoff
        ):
            retained.append(version_log.read(retained[-1].number - 1))
        referenced_dirs = {name for version in retained for name in version.folders}
        paths = [
            f"{table.name}/{name}"
            for name, version_number in self._write_folders(table).items()
            if name not in referenced_dirs
            and (
                version_number <= retained[0].number
                or f"{table.name}/{name}" in self._failed_writes
            )
        ]
        paths += [
            path
            for path, version_number in version_log.files().items()
            if version_number < retained[-1].number
        ]
        unreferenced_paths = [
            UnreferencedPath(table.name, f"{self.root}/{path}", self.folder.made(path))
            for path in paths
        ]
        self._release(table, retained[-1].number, list(filter(self.folder.made, paths)))
        return unreferenced_paths

    def _codec(self) -> str:
        """Return the session's codec if set, else zstd, which unlike Spark's default halves the size of hex strings."""
        return self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")

    def _scan(self, version: TableVersion, data_dirs: Sequence[str]) -> DataFrame:
        schema = StructType(list(version.schema)).add(_WRITE_ID_COLUMN, "string")
        base_path = self.path(version.table)
        if not data_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(
            basePath=base_path, ignoreMissingFiles=False
        )
        return reader.parquet(*(f"{base_path}/{name}" for name in data_dirs)).select(
            *schema.names
        )

    def _write_folders(self, table: Table) -> dict[str, int]:
        """Map each write directory to its target version number."""
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self.folder.names(table.name))
        )
        return {match[0]: int(match["number"] or 0) for match in matches}

    def _claim(self, table: Table) -> None:
        if not self.folder.exists(
            versions_dir := VersionLog(self.folder, table.name).place
        ):
            if self.folder.exists(table.name):
                raise FileExistsError(
                    f"{self.path(table)} exists and is not a table of this dataset"
                )
            self.folder.make_folder(versions_dir)

    def _replace(
        self,
        base_version: TableVersion | None,
        table: Table,
        df: DataFrame,
        last_run: int,
        notes: Mapping,
    ) -> None:
        if table.appendable and RUN_COLUMN not in df.columns:
            df = df.withColumn(RUN_COLUMN, F.lit(last_run))
        self._write(
            TableVersion(
                table,
                df.schema,
                base_version.number + 1 if base_version else 1,
                (),
                last_run,
                notes,
            ),
            df,
        )

    def _write(
        self,
        version: TableVersion,
        df: DataFrame,
        level: int = 0,
        notes_from: MetadataFn | None = None,
    ) -> None:
        """Write ``df`` to a new directory and commit ``version`` with that directory added."""
        table = version.table
        write_dir = self.folder.new_name(
            f"{table.name}/{_WRITE_ID_COLUMN}={level}-{version.number}-"
        )
        try:
            df.write.partitionBy(*table.partition_by).parquet(
                f"{self.root}/{write_dir}", compression=self._codec()
            )
            # An empty partitioned write produces no data files, and some readers reject such a directory.
            has_files = not table.partition_by or any(
                "=" in entry for entry in self.folder.names(write_dir)
            )
            added_dirs = [write_dir.partition("/")[2]] if has_files else []
            notes = (
                notes_from(self._scan(version, added_dirs).drop(_WRITE_ID_COLUMN))
                if notes_from
                else version.notes
            )
            self._commit(
                replace(version, folders=(*version.folders, *added_dirs), notes=notes)
            )
        except Exception:
            self._failed_writes.add(write_dir)
            raise

    def _commit(self, version: TableVersion) -> None:
        version_log = VersionLog(self.folder, version.table.name)
        version_log.add(
            replace(version, published_by=self.writer, published_at=time.time())
        )
        self._announce(version.table)

    def _announce(self, table: Table) -> None:
        """Update the head pointer and SQL definitions, repeating if another version is committed concurrently."""
        version_log = VersionLog(self.folder, table.name)
        synced_number = None
        while (latest_number := version_log.newest()) != synced_number:
            version = version_log.read(latest_number)
            synced_number = latest_number
            version_log.point("head", latest_number)
            for dialect in DIALECTS:
                definition = dialect.table(version, f"{self.folder.uri()}/{table.name}")
                self.folder.replace_text(
                    f"{SQL_DEFINITIONS_DIR}/{dialect.name}/tables/{table.name}.sql",
                    definition,
                )

    def _release(
        self, table: Table, oldest_number: int, owned_paths: Sequence[str]
    ) -> None:
        # Mark versions as expired before deleting files so that readers never see a partial version.
        self._announce(table)
        VersionLog(self.folder, table.name).point("oldest", oldest_number)
        for path in owned_paths:
            self.folder.remove(path)

    def _latest(self, table_name: str) -> TableVersion | None:
        version_log = VersionLog(self.folder, table_name)
        return (
            version_log.read(latest_number)
            if (latest_number := version_log.newest())
            else None
        )


class DryRunDataset(Dataset):
    """A dataset that never modifies storage. Writes are analysed and recorded in memory without their rows."""

    def __init__(self, dataset: Dataset):
        super().__init__(dataset.spark, dataset.root)
        self.folder = dataset.folder
        self._failed_writes = dataset._failed_writes
        self._planned: dict[str, TableVersion] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        return df.limit(0)

    def define_view(self, name: str, build_query: Callable[[Dialect], str]) -> None:
        """Skip publishing the view definition."""

    def compact(self, table: Table) -> None:
        """Skip compaction, since a dry run adds no directories."""

    def _claim(self, table: Table) -> None:
        """Skip reserving the table directory, since a dry run writes nothing."""

    def _release(
        self, table: Table, oldest_number: int, owned_paths: Sequence[str]
    ) -> None:
        """Skip cleanup, since a dry run only lists unreferenced paths."""

    def _write(
        self,
        version: TableVersion,
        df: DataFrame,
        level: int = 0,
        notes_from: MetadataFn | None = None,
    ) -> None:
        self._commit(
            replace(version, notes=notes_from(df.limit(0))) if notes_from else version
        )

    def _commit(self, version: TableVersion) -> None:
        self._planned[version.table.name] = version

    def _latest(self, table_name: str) -> TableVersion | None:
        return self._planned.get(table_name) or super()._latest(table_name)


def _get_compaction_level(dir_name: str) -> int:
    """Return how many times the rows in a write directory have been compacted."""
    return int(_WRITE_FOLDER_PATTERN.fullmatch(dir_name)["level"])


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the table's declared columns. Raise if one is missing or has an incompatible type."""
    target_schema = StructType(
        [field for field in schema if field.name != RUN_COLUMN]
    ).toNullable()
    return df.select(*target_schema.names).to(target_schema)
