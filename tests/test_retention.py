"""Tests for identifying former customers. All IDs are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendmart.months import generate_month_starts
from lendmart.plans.erasures import person
from lendmart.runtime import create_local_dataframe

JANUARY, FEBRUARY, MARCH = MONTHS = generate_month_starts("2023-01-01", "2023-03-01")


def test_id_normalization_only_ignores_ascii_case_and_surrounding_spaces(spark):
    expected_by_raw_id = {
        " C1 ": "C1",
        "c1": "C1",
        "é1": "é1",
        "aß": "Aß",
        "É": "É",
        "  ": None,
        "": None,
        None: None,
    }
    df = create_local_dataframe(
        spark, [(raw_id,) for raw_id in expected_by_raw_id], "id string"
    )
    assert dict(df.select("id", person(F.col("id"))).collect()) == expected_by_raw_id
