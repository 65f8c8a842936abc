"""Table metadata and the log of numbered files that records table versions.

A version is committed by creating the next numbered file, which only one writer can do. Alongside those files,
the ``head`` pointer is a hint for the latest version and ``oldest`` marks the first unexpired one. Reads and writes
therefore avoid listing the log, and their cost does not grow with the number of versions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from nameloom.sources.files import HadoopFolder


@dataclass(frozen=True)
class Table:
    """Storage configuration for a table. An ``appendable`` table has an extra ``run_no`` column, starting at 1.

    With ``merge_by`` keys, that column exists only in the data files. Reads apply the ``merge_with`` SQL aggregates
    to return one row per key (merge-on-read), so an append is an upsert whose cost depends only on the new rows.
    """

    name: str
    description: str = ""
    partition_by: tuple[str, ...] = ()
    appendable: bool = False
    merge_by: tuple[str, ...] = ()
    merge_with: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds writer-supplied metadata about its rows and is discarded when they change."""

    table: Table
    schema: StructType
    number: int
    folders: tuple[str, ...] = ()
    last_run: int = 0
    notes: Mapping = field(default_factory=dict)
    published_by: str = ""
    published_at: float = 0.0


class MissingTable(LookupError):
    """The requested table or version was never committed."""


class ExpiredVersionError(MissingTable):
    """The requested version is no longer retained."""


class WriteConflict(RuntimeError):
    """A concurrent writer modified the table after this writer read it. This write was not committed."""


class VersionLog:
    """The version files for ``table_name`` in a dataset's ``folder``."""

    def __init__(self, folder: HadoopFolder, name: str):
        self._folder, self._name = folder, name
        self.place = f"{name}/_versions"

    def newest(self) -> int:
        """Return the current version number, or 0 if there is none."""
        version_number = self._pointer("head") or max(self.files().values(), default=0)
        # The head pointer is stale if a writer stopped right after committing.
        while self._folder.exists(self._file(version_number + 1)):
            version_number += 1
        return version_number

    def oldest(self) -> int:
        """Return the oldest unexpired version number."""
        return self._pointer("oldest") or 1

    def read(self, version_number: int) -> TableVersion:
        """Load the metadata for the given version."""
        if not self._folder.exists(self._file(version_number)):
            raise MissingTable(
                f"there is no version {version_number} of {self._name} in {self._folder.uri()}"
            )
        metadata = json.loads(self._folder.read_text(self._file(version_number)))
        table = Table(**_lists_to_tuples(metadata.pop("table")))
        schema = StructType.fromJson(metadata.pop("schema"))
        return TableVersion(
            table, schema, **_lists_to_tuples(metadata | {"number": version_number})
        )

    def add(self, version: TableVersion) -> None:
        """Commit a version. Raise ``WriteConflict`` unless it directly follows the current one."""
        conflict_error = WriteConflict(
            f"another writer has changed {self._name} since version {version.number - 1}"
        )
        if self.newest() != version.number - 1:
            raise conflict_error
        serialized_fields = {
            "table": asdict(version.table),
            "schema": version.schema.toNullable().jsonValue(),
        }
        try:
            self._folder.publish_text(
                self._file(version.number),
                json.dumps(vars(version) | serialized_fields),
            )
        except FileExistsError:
            raise conflict_error from None

    def point(self, pointer: str, version_number: int) -> None:
        """Set the ``head`` or ``oldest`` pointer to the given version."""
        self._folder.replace_text(f"{self.place}/{pointer}", str(version_number))

    def files(self) -> dict[str, int]:
        """List the log directory and map each version file's path to its version number."""
        file_names = (
            name for name in self._folder.names(self.place) if name.endswith(".json")
        )
        return {
            f"{self.place}/{name}": int(name.removesuffix(".json"))
            for name in file_names
        }

    def _pointer(self, pointer: str) -> int | None:
        path = f"{self.place}/{pointer}"
        return int(self._folder.read_text(path)) if self._folder.exists(path) else None

    def _file(self, version_number: int) -> str:
        return f"{self.place}/{version_number:010}.json"


def _lists_to_tuples(metadata: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in metadata.items()
    }
