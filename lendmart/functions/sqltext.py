"""Helpers for quoting identifiers and escaping literals in Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | date | None) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to ${...} in SQL text, so also escape a brace after a dollar sign.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return str(value)


def finite_or_null(expression: str) -> str:
    """Cast the expression to double, replacing NaN and infinite values with null."""
    as_double = f"CAST({expression} AS DOUBLE)"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"IF(abs({as_double}) < {literal(math.inf)}, {as_double}, NULL)"


def total(terms: Iterable[str]) -> str:
    """Sum one or more expressions as a balanced tree, because long chains slow down query planning."""
    terms = list(terms)
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
