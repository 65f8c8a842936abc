"""A DuckDB client that reads a dataset using only its published SQL."""

from pathlib import Path

import duckdb


def connect_duckdb(root: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in sorted(Path(root).glob("_sql/duckdb/*/*.sql")):
        connection.execute(path.read_text("utf-8"))
    return connection
