"""Helpers for quoting and building the SQL expressions generated from the contract list and the event catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def in_list(expression: str, values: Iterable[str]) -> str:
    """Build ``expression IN (values)``, or ``false`` if there are no values."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with OR, or return ``false`` if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def case_when(branches: Mapping[str, str]) -> str:
    """Build a CASE expression that yields the value of the first true condition in ``branches``, or null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {when_clauses} END" if when_clauses else "cast(NULL AS string)"


def constant_map(values: Mapping[str, str]) -> str:
    """Build a map literal from string keys to constant expressions. A map lookup generates less code than a CASE."""
    return (
        "map("
        + ", ".join(f"{literal(key)}, {value}" for key, value in values.items())
        + ")"
    )
