"""Tests that materialized validated tables are read only while they are up to date with silver."""

from __future__ import annotations

from lendmart import cli
from lendmart.months import generate_month_starts
from lendmart.plans import validated, validation
from lendmart.plans.jobs import restore_silver
from lendmart.plans.views import DerivedViews
from lendmart.runtime import materialize
from lendmart.schemas import FEEDS, FINANCIALS, LEDGER
from tests.support import assert_same_rows, get_physical_plan

SPRING_MONTHS = generate_month_starts("2024-03-01", "2024-05-01")


def test_views_read_materialized_months_and_recompute_stale_ones(spark, odd_archive):
    mart = restore_silver(spark, odd_archive, FEEDS)
    views = DerivedViews.of_datamart(mart, SPRING_MONTHS)

    def assert_views_consistent_with_silver() -> None:
        for actual_df, expected_df in (
            (
                views.validated_ledger(),
                validation.validated_ledger(views.silver(LEDGER)),
            ),
            (
                views.validated_features(),
                validation.validated_features(*views.customer_tables()),
            ),
        ):
            assert actual_df.dtypes == expected_df.dtypes
            assert_same_rows(actual_df, expected_df)

    cli.main(
        [
            "validate",
            mart.root,
            "--start",
            str(SPRING_MONTHS[0]),
            "--end",
            str(SPRING_MONTHS[-1]),
        ]
    )
    assert "Exchange" not in get_physical_plan(
        views.validated_ledger()
    ) + get_physical_plan(views.validated_features())
    assert_views_consistent_with_silver()

    for feed, month in ((LEDGER, SPRING_MONTHS[0]), (FINANCIALS, SPRING_MONTHS[1])):
        mart.silver(feed).add(materialize(mart.silver(feed).read([month]), "resent"))
    assert_views_consistent_with_silver()
    assert validated.refresh(mart, SPRING_MONTHS) == {
        "ledger": [SPRING_MONTHS[0]],
        "features": [SPRING_MONTHS[1]],
    }
    assert validated.refresh(mart, SPRING_MONTHS) == {"ledger": [], "features": []}
