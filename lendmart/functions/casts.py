"""Lenient casts for raw feed strings: unparseable values become null instead of raising an error.

Spark's built-in casts are both too strict and too permissive. `try_cast` rejects '3.0' as an integer,
yet accepts '1.5f' as a float and '12345-01-01' as a date, so a regex determines what is valid. Regex
matching costs several times as much as the cast, so a fast path skips it for simple formats on which
Spark's cast and the regex agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

INTEGER_PATTERN = r"[+-]?\d++(?:\.\d*+)?"
BARE_FRACTION_PATTERN = r"[+-]?\.\d++"
FLOAT_PATTERN = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))"
NAN_PATTERN = r"[+-]?(?i:nan)"
DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T](?s:.*+))?)?)?"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def lenient_cast(column: str, data_type: str) -> Column:
    """Cast a string column to the SQL type `data_type`, ignoring whitespace around numbers and dates.

    - string: empty strings become null; values are not trimmed.
    - integers: fractions are truncated; exponents, underscores and overflow yield null.
    - float and double: accepts decimals with an optional exponent, NaN and infinities.
    - date: year-month-day; a missing month or day defaults to 1 and any time component is ignored.
    """
    str_expr = f"CAST({quoted(column)} AS STRING)"
    if data_type == "string":
        return F.expr(f"IF({str_expr} = '', NULL, {str_expr})")
    if data_type in INTEGER_TYPES:
        return F.expr(f"try_cast({_integer_text_sql(str_expr)} AS {data_type})")
    if data_type in FLOATING_TYPES:
        return F.expr(f"CAST({_to_double_sql(str_expr)} AS {data_type})")
    if data_type == "date":
        return F.expr(f"try_cast({_date_text_sql(str_expr)} AS DATE)")
    return F.expr(f"try_cast({str_expr} AS {data_type})")


def to_double_or_default(column: str, default: float) -> Column:
    """Cast a string column to double, using `default` for null, NaN or unparseable values."""
    return F.nanvl(
        F.coalesce(lenient_cast(column, "double"), F.lit(default)), F.lit(default)
    )


def _full_match_sql(str_expr: str, pattern: str) -> str:
    return f"{str_expr} RLIKE " + literal(rf"\A\s*+(?:{pattern})\s*+\z")


def _integer_text_sql(str_expr: str) -> str:
    return f"""CASE WHEN ltrim('0123456789-', {str_expr}) = '' THEN {str_expr}
                    WHEN {_full_match_sql(str_expr, INTEGER_PATTERN)} THEN substring_index({str_expr}, '.', 1)
                    WHEN {_full_match_sql(str_expr, BARE_FRACTION_PATTERN)} THEN '0' END"""


def _to_double_sql(str_expr: str) -> str:
    # Among strings that start like a number, only plain decimals still parse after appending an exponent.
    fast_path = f"IF({str_expr} >= '-' AND {str_expr} < ':', try_cast(concat({str_expr}, 'e0') AS DOUBLE), NULL)"
    regex_fallback = f"CASE WHEN {_full_match_sql(str_expr, FLOAT_PATTERN)} THEN {str_expr} WHEN {_full_match_sql(str_expr, NAN_PATTERN)} THEN 'NaN' END"
    return f"coalesce({fast_path}, try_cast({regex_fallback} AS DOUBLE))"


def _date_text_sql(str_expr: str) -> str:
    is_month_start = f"octet_length({str_expr}) = 10 AND endswith({str_expr}, '-01') AND instr({str_expr}, '-') = 5 AND {str_expr} >= '1'"
    return f"IF({is_month_start} OR {_full_match_sql(str_expr, DATE_PATTERN)}, {str_expr}, NULL)"
