from __future__ import annotations

import pytest

from lendmart.months import build_month_calendar, generate_month_starts
from tests.support import day, collect_sorted_tuples


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2023-11-15", "2024-01-01", ["2023-11-01", "2023-12-01", "2024-01-01"]),
        ("2023-01-20", "2023-01-10", ["2023-01-01"]),
        ("2023-03-01", "2023-01-01", []),
    ],
)
def test_calendar_truncates_start_to_month_and_includes_end(
    spark, start, end, expected
):
    months = generate_month_starts(start, end)
    assert list(months) == [day(text) for text in expected]
    assert collect_sorted_tuples(build_month_calendar(spark, months)) == [
        (month,) for month in months
    ]


@pytest.mark.parametrize("malformed", ["2023-13-01", "01/02/2023", "2023-01", "", None])
def test_malformed_dates_are_rejected(malformed):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        generate_month_starts("2023-01-01", malformed)
