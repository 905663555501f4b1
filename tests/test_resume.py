"""Tests that a resumed run skips only the silver partitions it already completed. All rows are synthetic."""

from __future__ import annotations

import pytest

from lendmart.months import generate_month_starts
from lendmart.plans.datamart import Datamart
from lendmart.plans.rules import CleaningRules
from lendmart.schemas import FEEDS, LEDGER
from tests.support import make_raw_df, collect_sorted_tuples

JANUARY, FEBRUARY = MONTHS = generate_month_starts("2024-01-01", "2024-02-01")


class InterruptedDatamart(Datamart):
    def refine(self, feed, months):
        if feed != LEDGER:
            return super().refine(feed, months)
        super().refine(feed, [JANUARY])
        raise InterruptedError


def sources(spark, balance):
    rows = [
        {"loan_id": "L", "customer_id": "C", "balance": balance, "snapshot_date": month}
        for month in MONTHS
    ]
    return {feed: make_raw_df(spark, feed, rows) for feed in FEEDS}


def test_resume_skips_completed_partitions_and_overwrites_those_from_earlier_runs(
    spark, tmp_path
):
    mart = Datamart(spark, str(tmp_path))
    mart.land(LEDGER, sources(spark, 1)[LEDGER], MONTHS)
    mart.refine(LEDGER, MONTHS)
    with pytest.raises(InterruptedError):
        InterruptedDatamart(spark, mart.root).backfill(
            sources(spark, 2), MONTHS, run_id="again"
        )
    completed_files = mart.silver(LEDGER).files([JANUARY])
    mart.backfill(sources(spark, 2), MONTHS, run_id="again")
    assert mart.silver(LEDGER).files([JANUARY]) == completed_files
    assert collect_sorted_tuples(mart.silver(LEDGER).read(MONTHS), "balance") == [
        (2,),
        (2,),
    ]


def test_resume_rebuilds_completed_partition_when_cleaning_rules_change(
    spark, tmp_path
):
    mart = Datamart(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        InterruptedDatamart(spark, mart.root).backfill(
            sources(spark, "2_"), MONTHS, run_id="again"
        )
    mart.rules.change(CleaningRules(frozenset({"balance"})))
    mart.backfill(sources(spark, "2_"), MONTHS, run_id="again")
    assert collect_sorted_tuples(mart.silver(LEDGER).read(MONTHS), "balance") == [
        (2,),
        (2,),
    ]
