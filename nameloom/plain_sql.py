"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The files in ``plans/sql`` and ``streaming/sql`` use the jobs' default parameters and omit skew handling.
They document each job's logic concisely and allow its output to be validated on a sample with a second
engine. A ``-- uses: a, b`` directive makes other files available as CTEs under their names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans", "streaming")


def load_statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    sql_files = (
        entry
        for folder in _SQL_FOLDERS
        for entry in (files("nameloom") / folder / "sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def build_job_sql(name: str) -> str:
    """Build a self-contained query for a job, with all its dependencies as common table expressions."""
    statements = load_statements()

    def resolve_dependencies(statement_name: str) -> list[str]:
        uses_match = re.search(
            r"^-- uses: (.+)$", statements[statement_name], re.MULTILINE
        )
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return [
            *(
                dep
                for direct_dep in direct_deps
                for dep in resolve_dependencies(direct_dep)
            ),
            statement_name,
        ]

    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
