"""Reference implementations in plain DuckDB SQL of the corpus jobs that have an exact result."""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the SQL query for the named job, using its default parameters."""
    return (files("nameloom.llm") / "sql" / f"{name}.sql").read_text("utf-8")
