"""Utilities for the monthly snapshot calendar shared by all tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

Months = Sequence[date]


@dataclass(frozen=True)
class MonthsFrom:
    """An unbounded range of month start dates beginning with the month of `start`. Supported by streams and merges."""

    start: date


MonthRange = Months | MonthsFrom


def is_in_range(column: str, months: MonthRange) -> Column:
    """Return whether the date column exactly matches one of the month start dates."""
    if isinstance(months, MonthsFrom):
        return F.expr(
            f"{quoted(column)} >= {literal(months.start.replace(day=1))} AND day({quoted(column)}) = 1"
        )
    return F.expr(
        f"{quoted(column)} IN ({', '.join(map(literal, months))})"
        if months
        else "false"
    )


def get_expected_months(months: MonthRange, observed_months: Months) -> list[date]:
    """Return the months a table should contain: all of a closed range, or an open range up to the last observed month.

    Future months are included only if observed, so a single invalid date can't add thousands of months.
    """
    if not isinstance(months, MonthsFrom):
        return list(months)
    return sorted(
        {
            *generate_month_starts(
                months.start,
                min(max(observed_months, default=months.start), date.today()),
            ),
            *observed_months,
        }
    )


def parse_date(value: str | date) -> date:
    """Parse a job's date argument, raising ValueError unless it is a valid YYYY-MM-DD date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ValueError(
            f"expected a date written as YYYY-MM-DD, got {value!r}"
        ) from None


def generate_month_starts(start: str | date, end: str | date) -> tuple[date, ...]:
    """Return the first day of each month from the month of `start` through `end`, or an empty tuple if there are none."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in map(parse_date, (start, end))
    )
    return tuple(
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    )


def build_month_calendar(spark: SparkSession, months: Months) -> DataFrame:
    """Return the months as a DataFrame with a single `snapshot_date` column."""
    date_literals = ", ".join(map(literal, months))
    return spark.sql(
        f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS snapshot_date"
    )


def month_index(column: str) -> Column:
    """Convert a date to a sequential month index, so consecutive months differ by 1."""
    return F.expr(f"year({quoted(column)}) * 12 + month({quoted(column)})")


# Default months for jobs that process an archive.
CALENDAR = generate_month_starts("2023-01-01", "2024-12-01")
