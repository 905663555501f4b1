"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from lendmart.cli import get_report_jobs
from lendmart.plans import gold
from lendmart.plans.jobs import restore_silver
from lendmart.plans.views import DerivedViews
from lendmart.portfolio import exposure
from lendmart.schemas import FEEDS, LEDGER
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, odd_archive, feed):
    plan = get_physical_plan(DerivedViews.of_archive(spark, odd_archive).silver(feed))
    assert "codegen id" in plan and not re.search("Exchange|Python|Arrow", plan)


def test_label_store_uses_predicate_pushdown_and_column_pruning(spark, odd_archive):
    plan = get_physical_plan(
        gold.label_store(
            restore_silver(spark, odd_archive, [LEDGER]).silver(LEDGER).read()
        )
    )
    assert "EqualTo(mob,6)" in plan and "Exchange" not in plan
    assert (
        "ReadSchema: struct<loan_id:string,customer_id:string,loan_start_date:date,mob:int,dpd:int>"
        in plan
    )


def test_each_customer_table_is_shuffled_once(spark, odd_archive):
    views = DerivedViews.of_archive(spark, odd_archive)
    assert (
        count_shuffles(views.feature_store()),
        count_shuffles(views.validated_features()),
    ) == (3, 3)


def test_top_overdue_ranking_applies_partial_window_group_limit(spark, odd_archive):
    plan = get_physical_plan(
        exposure.rank_top_overdue_customers(
            DerivedViews.of_archive(spark, odd_archive).validated_ledger()
        )
    )
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*, 100, Partial", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("ledger_gaps", 2),
        ("ledger_reconciliation", 2),
        ("delinquency_episodes", 2),
        ("installment_settlement", 2),
        ("customer_exposure", 2),
        ("attribute_history", 2),
        ("clickstream_trailing_features", 2),
        ("vintage_curves", 3),
        ("label_restatements", 2),
    ],
)
def test_reports_limit_shuffles_and_avoid_single_partition_exchanges(
    spark, odd_archive, name, most_shuffles
):
    report_df = get_report_jobs()[name](spark, odd_archive)
    assert count_shuffles(report_df) <= most_shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython",
        get_physical_plan(report_df),
    )
