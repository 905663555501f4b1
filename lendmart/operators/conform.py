"""Conform a raw feed to its declared schema and the snapshot calendar."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.casts import lenient_cast
from lendmart.functions.sqltext import literal, quoted
from lendmart.months import MonthRange, is_in_range
from lendmart.schemas import SNAPSHOT_DATE


class MissingColumnsError(ValueError):
    """Raised when a feed is missing columns declared in its schema."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise MissingColumnsError unless all required columns are present (case-insensitive)."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"declared columns are absent: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Apply the schema's types and column name casing; values that can't be cast become null.

    No rows are dropped, undeclared columns pass through and column order is preserved.
    """
    require_columns(df, schema)
    current_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_column(name: str, dtype: str) -> Column:
        if dtype != "string" and current_types[name.lower()] == dtype:
            return F.expr(quoted(name))
        return lenient_cast(name, dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in schema.items()}
    )


def add_missing_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    missing_columns = {
        name: F.expr(f"CAST(NULL AS {dtype})")
        for name, dtype in schema.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def is_one_of(column: str, values: Iterable) -> Column:
    """Return whether the column equals one of the values; always false if `values` is empty."""
    literals = ", ".join(map(literal, values))
    return F.expr(f"{quoted(column)} IN ({literals})" if literals else "false")


def select_snapshots(df: DataFrame, months: MonthRange) -> DataFrame:
    """Cast `snapshot_date` to a date and keep the rows that exactly match one of the given dates.

    Dates are not truncated to the month, so a mid-month row belongs to no snapshot.
    """
    return conform_to_schema(df, {SNAPSHOT_DATE: "date"}).filter(
        is_in_range(SNAPSHOT_DATE, months)
    )
