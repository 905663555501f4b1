"""Column expressions that clean sentinel values and unwanted characters from source system strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted


def remove_substring(column: str, substring: str) -> Column:
    """Remove every occurrence of `substring` from the column."""
    return F.expr(f"replace(CAST({quoted(column)} AS STRING), {literal(substring)})")


def replace_sentinel(column: str, sentinel: str, replacement: str) -> Column:
    """Replace values equal to `sentinel` with `replacement`, leaving other values and nulls unchanged."""
    str_expr = f"CAST({quoted(column)} AS STRING)"
    return F.expr(
        f"IF({str_expr} = {literal(sentinel)}, {literal(replacement)}, {str_expr})"
    )


def match_or_default(column: str, pattern: str, default: str) -> Column:
    """Return the value if it fully matches `pattern`, otherwise `default` (including for nulls)."""
    str_expr = f"CAST({quoted(column)} AS STRING)"
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return F.expr(
        f"IF({str_expr} RLIKE {anchored_pattern}, {str_expr}, {literal(default)})"
    )


def sentinel_flag(column: str, sentinel: str) -> Column:
    """Return 1 where the value equals `sentinel`, otherwise 0 (including for nulls)."""
    return F.expr(f"CAST({quoted(column)} <=> {literal(sentinel)} AS INT)")
