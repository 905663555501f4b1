"""Apply late-arriving rows to months that have already been loaded.

There are two strategies. A rerun appends the late rows to the feed and rebuilds their months, so both
the correction and the original row are kept. A merge upserts them, keeping the latest delivery per key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lendmart.months import MonthRange, Months
from lendmart.operators.conform import select_snapshots, add_missing_columns
from lendmart.plans import increments, silver
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.runtime import materialize, run_in_parallel, temporary_intermediates
from lendmart.schemas import (
    CUSTOMER_FEEDS,
    DELIVERY_COLUMNS,
    FINANCIALS,
    LEDGER,
    MERGE_COLUMNS,
    SNAPSHOT_DATE,
    Feed,
)


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates of `df`, which must already be filtered to a range of months."""
    return sorted(row[0] for row in df.select(SNAPSHOT_DATE).distinct().collect())


def rerun_late_months(
    mart: Datamart,
    ledger_feed: DataFrame,
    late_rows: DataFrame,
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> list[date]:
    """Rebuild the given months that have late ledger rows, from bronze through to the labels."""
    affected_months = collect_snapshot_dates(select_snapshots(late_rows, months))
    combined_df = ledger_feed.unionByName(
        late_rows.drop(*DELIVERY_COLUMNS), allowMissingColumns=True
    )
    mart.reload_ledger(combined_df, affected_months, definition)
    return affected_months


def merge_late_rows(
    mart: Datamart,
    feed: Feed,
    late_rows: DataFrame,
    months: MonthRange,
    on_merged: Callable[[DataFrame, Months], object] | None = None,
) -> list[date]:
    """Clean late rows with the stored rules, upsert them into the feed's silver table and return the affected months.

    Only the buckets containing their keys are rewritten. Merged rows record their delivery, so an older
    row never overwrites a newer one, regardless of batching, ordering or replays. The raw rows are also
    stored, so that a silver rebuild reapplies them. A month that was never loaded contains only its late
    rows. Erased customers are skipped. `on_merged` is called with the changes and the affected months.
    """
    with temporary_intermediates(mart.spark):
        deliveries_df = materialize(
            mart.erasures.skip(select_snapshots(late_rows, months)),
            "deliveries",
            mart.spark,
        )
        changes = materialize(
            silver.get_latest_changes(feed, deliveries_df, mart.rules.current()),
            "changes",
        )
        affected_months = collect_snapshot_dates(changes)
        if affected_months:
            outdated_months = mart.outdated_months(feed, affected_months)
            up_to_date_months = increments.exclude_months(
                affected_months, outdated_months
            )
            # A rerun stores duplicate deliveries, which does not affect the results.
            store_deliveries = partial(mart.deliveries(feed).add, deliveries_df)
            apply_changes = partial(
                increments.correct_silver, mart, feed, changes, up_to_date_months
            )
            if outdated_months:
                store_deliveries()
                mart.refine(feed, outdated_months)
                apply_changes()
            else:
                run_in_parallel(mart.spark, store_deliveries, apply_changes)
            if on_merged:
                on_merged(changes, affected_months)
    return affected_months


def refresh_labels(
    mart: Datamart,
    late_ledger: DataFrame,
    months: MonthRange,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> list[date]:
    """Merge late ledger rows into silver and update the labels of the affected loans."""
    update_labels = partial(increments.update_labels, mart, definition=definition)
    return merge_late_rows(mart, LEDGER, late_ledger, months, update_labels)


def refresh_features(
    mart: Datamart, late_financials: DataFrame, months: MonthRange
) -> list[date]:
    """Merge late financials into silver and update the features of the affected customers."""

    def update_features(changes: DataFrame, affected_months: Months) -> None:
        # A month that is not yet loaded for the other feeds has no feature rows to refresh.
        missing_months = [
            month
            for feed in CUSTOMER_FEEDS
            for month in mart.silver(feed).absent(affected_months)
        ]
        increments.update_features(
            mart, changes, increments.exclude_months(affected_months, missing_months)
        )

    return merge_late_rows(mart, FINANCIALS, late_financials, months, update_features)


def refresh_gold(
    mart: Datamart,
    feed: Feed,
    late_rows: DataFrame,
    months: MonthRange,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> list[date]:
    """Merge late ledger rows or financials, and refresh the downstream gold store."""
    if feed == LEDGER:
        return refresh_labels(mart, late_rows, months, definition)
    if feed == FINANCIALS:
        return refresh_features(mart, late_rows, months)
    raise ValueError(f"{feed.name} has no late deliveries")


def with_delivery_id(df: DataFrame) -> DataFrame:
    """Replace the merge metadata columns with a trailing `delivery_id`, null where no late row was merged.

    If the feed already has a column of that name, it is renamed to `feed_delivery_id`.
    """
    df = add_missing_columns(df, MERGE_COLUMNS).withColumnRenamed(
        "delivery_id", "feed_delivery_id"
    )
    return df.withColumn("delivery_id", df["merged_delivery_id"]).drop(*MERGE_COLUMNS)
