"""Render Python values and column names as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: object) -> str:
    """Render a value as a SQL literal. Lists and tuples become arrays, and mappings become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${name} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Mapping):
        return (
            "named_struct("
            + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in value.items())
            + ")"
        )
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(map(literal, value)) + ")"
    raise TypeError(f"no SQL literal for {value!r}")


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` equals one of the literals in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
