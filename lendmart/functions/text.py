"""Feature extraction from free text. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

TWO_NUMBERS_PATTERN = r"\A\D*+(\d++)\D++(\d++)\D*+\z"


def multi_hot_encode(column: str, phrases: Mapping[str, str]) -> dict[str, Column]:
    """Map each key of `phrases` to a boolean column indicating whether the text contains that phrase."""
    return {
        flag: F.expr(f"contains({quoted(column)}, {literal(phrase)})")
        for flag, phrase in phrases.items()
    }


def parse_duration_months(column: str) -> Column:
    """Text such as '22 Years and 1 Months' as a number of months, here 265.

    Text without 'and' counts as no duration, 0. With it, the text must hold exactly two numbers,
    years and then months, whose total fits an int; otherwise the duration is null.
    """
    text = quoted(column)
    pattern = literal(TWO_NUMBERS_PATTERN)
    years, months = (
        f"try_cast(regexp_extract({text}, {pattern}, {group}) AS INT)"
        for group in (1, 2)
    )
    return F.expr(
        f"""CASE WHEN {text} IS NULL OR NOT contains({text}, 'and') THEN 0
                 WHEN {text} RLIKE {pattern} THEN try_add(try_multiply({years}, 12), {months}) END"""
    )


def extract_fields(column: str, patterns: Mapping[str, str]) -> dict[str, Column]:
    """Map each key of `patterns` to its first capture group: empty if there is no match, null for null input."""
    return {
        name: F.regexp_extract(column, pattern, 1) for name, pattern in patterns.items()
    }
