"""SQL view definitions that let clients query a table version by name without this library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from nameloom.functions import sqltext
from nameloom.sources.versions import TableVersion


class Dialect:
    """A query engine's SQL dialect. ``micros`` names its function for converting timestamps to epoch microseconds."""

    name: str
    micros: str
    array_size: str

    def table(self, version: TableVersion, location: str) -> str:
        """Return the DDL for a view with exactly the rows and columns of the table version at ``location``."""
        table = version.table
        schema = version.schema.toNullable()
        if version.folders:
            setup_sql, relation = self._files(
                table.name, schema, location, version.folders
            )
        else:
            null_columns = (
                f"CAST(NULL AS {self._type(field.dataType)}) AS {self._quote(field.name)}"
                for field in schema
            )
            setup_sql = ""
            relation = f"(SELECT {', '.join(null_columns)} LIMIT 0)"
        select_list = ", ".join(
            [*table.merge_by, *table.merge_with] or map(self._quote, schema.names)
        )
        group_by = f"\nGROUP BY {', '.join(table.merge_by)}" if table.merge_by else ""
        header = f"-- Version {version.number} of {table.name}.\n"
        return (
            header
            + setup_sql
            + self.view(table.name, f"SELECT {select_list}\nFROM {relation}{group_by}")
        )

    def view(self, name: str, query: str) -> str:
        """Return the statement that registers ``query`` as a session-scoped temporary view."""
        return f"CREATE OR REPLACE TEMPORARY VIEW {self._quote(name)} AS\n{query.strip()};\n"

    def _files(
        self,
        table_name: str,
        schema: StructType,
        location: str,
        data_dirs: Sequence[str],
    ) -> tuple[str, str]:
        """Return any setup statements and the relation that reads the data directories."""
        raise NotImplementedError

    def _quote(self, identifier: str) -> str:
        raise NotImplementedError

    def _type(self, data_type: DataType) -> str:
        raise NotImplementedError


class _SparkDialect(Dialect):
    name, micros, array_size = "spark", "unix_micros", "size"

    def _files(
        self,
        table_name: str,
        schema: StructType,
        location: str,
        data_dirs: Sequence[str],
    ) -> tuple[str, str]:
        schema_ddl = ", ".join(
            f"{self._quote(field.name)} {self._type(field.dataType)}"
            for field in schema
        )
        options = {
            "path": f"{location}/{{{','.join(data_dirs)}}}",
            "basePath": location,
            "ignoreMissingFiles": "false",
        }
        options_sql = ", ".join(
            f"{key} {sqltext.literal(value)}" for key, value in options.items()
        )
        view_name = self._quote(f"_{table_name}_files")
        return (
            f"CREATE OR REPLACE TEMPORARY VIEW {view_name} ({schema_ddl})\nUSING parquet OPTIONS ({options_sql});\n",
            view_name,
        )

    def _quote(self, identifier: str) -> str:
        return sqltext.quote_identifier(identifier)

    def _type(self, data_type: DataType) -> str:
        return data_type.simpleString()


class _DuckDBDialect(Dialect):
    name, micros, array_size = "duckdb", "epoch_us", "len"

    def _files(
        self,
        table_name: str,
        schema: StructType,
        location: str,
        data_dirs: Sequence[str],
    ) -> tuple[str, str]:
        base_path = location.removeprefix("file:").replace("'", "''")
        patterns = ", ".join(
            f"'{base_path}/{data_dir}/**/*.parquet'" for data_dir in data_dirs
        )
        return "", f"read_parquet([{patterns}], hive_partitioning = true)"

    def _quote(self, identifier: str) -> str:
        return '"' + identifier.replace('"', '""') + '"'

    def _type(self, data_type: DataType) -> str:
        match data_type:
            case ArrayType():
                return f"{self._type(data_type.elementType)}[]"
            case MapType():
                return f"MAP({self._type(data_type.keyType)}, {self._type(data_type.valueType)})"
            case StructType():
                return f"STRUCT({', '.join(f'{self._quote(field.name)} {self._type(field.dataType)}' for field in data_type)})"
        type_name = data_type.simpleString()
        return {"timestamp": "timestamptz", "timestamp_ntz": "timestamp"}.get(
            type_name, type_name
        )


DIALECTS = (_SparkDialect(), _DuckDBDialect())
