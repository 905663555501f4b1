"""Datamart jobs that run against an archive of the raw feeds.

Each job takes a SparkSession and the archive directory, builds its tables for the standard calendar
under a new root in the shared scratch directory, and reads back the stored result. The validated
tables and the training data can also be derived from an existing datamart, for any months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendmart.months import CALENDAR, Months, generate_month_starts, parse_date
from lendmart.operators.conform import conform_to_schema, is_one_of
from lendmart.plans import corrections, retention, validation
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import LabelDefinition
from lendmart.plans.rules import CleaningRules
from lendmart.plans.views import DerivedViews
from lendmart.runtime import parallel_map, make_scratch_path
from lendmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_FEEDS,
    DELIVERY_COLUMNS,
    FEEDS,
    FINANCIALS,
    LEDGER,
    SNAPSHOT_DATE,
    Feed,
)
from lendmart.sources.archive import Archive

# Three additional numeric columns in financials that often contain stray underscores.
EXTENDED_CLEANING_RULES = CleaningRules(
    frozenset({"monthly_inhand_salary", "num_of_delayed_payment", "monthly_balance"})
)


def create_empty_datamart(spark: SparkSession) -> Datamart:
    """Create an empty datamart in the shared scratch directory."""
    return Datamart(spark, make_scratch_path(spark, "datamart"))


def restore_silver(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Datamart:
    """Create a datamart and build its silver tables directly from the archive, bypassing bronze."""
    mart = create_empty_datamart(spark)
    views = DerivedViews.of_archive(spark, data_dir)
    parallel_map(
        spark,
        lambda feed: mart.silver(feed).replace(views.silver(feed), CALENDAR),
        feeds,
    )
    return mart


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast late-arriving ledger rows to the declared schema, passing the delivery columns through."""
    return conform_to_schema(
        Archive(spark, data_dir).late_rows(LEDGER), LEDGER.declared
    )


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of typed monthly clickstream metrics."""
    return _build_bronze_and_silver(spark, data_dir, CLICKSTREAM)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customer profiles with cleaned ages and flags for missing SSNs and occupations."""
    return _build_bronze_and_silver(spark, data_dir, ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customer financials with loan-type flags, credit history and payment behaviour."""
    return _build_bronze_and_silver(spark, data_dir, FINANCIALS)


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver ledger with months on book, missed installments and days past due."""
    return _build_bronze_and_silver(spark, data_dir, LEDGER)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four silver tables from bronze and return their monthly statistics."""
    mart = create_empty_datamart(spark)
    mart.backfill_bronze(Archive(spark, data_dir).feeds(), CALENDAR)
    mart.backfill_silver(CALENDAR)
    return mart.inventory(CALENDAR, ["silver"]).drop("layer", "defaults")


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan by whether it was 30 or more days past due at six months on book."""
    mart = restore_silver(spark, data_dir, [LEDGER])
    mart.publish_labels(CALENDAR)
    return mart.label_store.read(CALENDAR)


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 59-column monthly customer feature store."""
    mart = restore_silver(spark, data_dir, CUSTOMER_FEEDS)
    mart.publish_features(CALENDAR)
    return mart.feature_store.read(CALENDAR)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and feature stores from silver and return their monthly statistics."""
    mart = restore_silver(spark, data_dir, FEEDS)
    mart.backfill_gold(CALENDAR)
    return mart.inventory(CALENDAR, ["gold"]).drop("layer")


def late_rows_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess months with late-arriving ledger rows and return all labels, with those months flagged in `rerun`."""
    mart = create_empty_datamart(spark)
    archive = Archive(spark, data_dir)
    ledger_source = archive.feed(LEDGER)
    mart.reload_ledger(ledger_source, CALENDAR)
    rerun_months = corrections.rerun_late_months(
        mart, ledger_source, archive.late_rows(LEDGER), CALENDAR
    )
    return mart.label_store.read(CALENDAR).withColumn(
        "rerun", is_one_of(SNAPSHOT_DATE, rerun_months)
    )


def emptied_month_rerun(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-06-01",
) -> DataFrame:
    """Reload a range of ledger months from late-arriving rows only, truncating months that have none."""
    months = generate_month_starts(start, end)
    mart = create_empty_datamart(spark)
    archive = Archive(spark, data_dir)
    mart.reload_ledger(archive.feed(LEDGER), CALENDAR)
    mart.reload_ledger(archive.late_rows(LEDGER).drop(*DELIVERY_COLUMNS), months)
    return mart.inventory(CALENDAR, feeds=[LEDGER])


def label_redefinition(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-12-01",
    dpd: int = 60,
    mob: int = 9,
) -> DataFrame:
    """Relabel a range of months with a different definition and return the full label store."""
    months = generate_month_starts(start, end)
    definition = LabelDefinition(dpd, mob)
    mart = restore_silver(spark, data_dir, [LEDGER])
    mart.publish_labels(CALENDAR)
    mart.publish_labels(months, definition)
    return mart.label_store.read(CALENDAR)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows into the silver ledger, keeping the latest delivery per key, and return the ledger."""
    mart = restore_silver(spark, data_dir, [LEDGER])
    corrections.merge_late_rows(
        mart, LEDGER, Archive(spark, data_dir).late_rows(LEDGER), CALENDAR
    )
    return corrections.with_delivery_id(mart.silver(LEDGER).read(CALENDAR))


def feature_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving financials into silver, refresh the affected months and return the feature store."""
    mart = restore_silver(spark, data_dir, CUSTOMER_FEEDS)
    mart.publish_features(CALENDAR)
    corrections.refresh_features(
        mart, Archive(spark, data_dir).late_rows(FINANCIALS), CALENDAR
    )
    return corrections.with_delivery_id(mart.feature_store.read(CALENDAR))


def cleaning_rule_rebuild(
    spark: SparkSession, data_dir: str, rules: CleaningRules = EXTENDED_CLEANING_RULES
) -> DataFrame:
    """Rebuild the feature store with rules that strip underscores from additional numeric columns in financials.

    Saves the rules, rebuilds silver financials from stored bronze, then rebuilds the features from stored silver.
    """
    mart = _build_full_datamart(spark, data_dir)
    mart.rules.change(rules)
    mart.backfill_silver(CALENDAR, [FINANCIALS])
    mart.publish_features(CALENDAR)
    return mart.feature_store.read(CALENDAR)


def customer_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Purge customers last active before the cutoff and report remaining and deleted rows per table and month."""
    cutoff_date = parse_date(cutoff)
    return retention.purge(_build_full_datamart(spark, data_dir), cutoff_date)


def validated_ledger(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    folder: str | None = None,
) -> DataFrame:
    """Return one validated ledger row per loan and month, writing valid and quarantined rows to `folder`."""
    result = validation.validate_ledger(
        DerivedViews.at(spark, data_dir, months).silver(LEDGER)
    )
    return result.store(folder or make_scratch_path(spark, "validated-ledger"), months)


def validated_features(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    folder: str | None = None,
) -> DataFrame:
    """Return one validated feature row per customer and month, writing valid and quarantined rows to `folder`."""
    result = validation.validate_features(
        *DerivedViews.at(spark, data_dir, months).customer_tables()
    )
    return result.store(
        folder or make_scratch_path(spark, "validated-features"), months
    )


def labels_with_features(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Join each validated label to its customer's features as of the loan start date."""
    return DerivedViews.at(spark, data_dir, months).labels_with_features()


def _build_full_datamart(spark: SparkSession, data_dir: str) -> Datamart:
    mart = create_empty_datamart(spark)
    mart.backfill(Archive(spark, data_dir).feeds(), CALENDAR)
    return mart


def _build_bronze_and_silver(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    mart = create_empty_datamart(spark)
    mart.land(feed, Archive(spark, data_dir).feed(feed), CALENDAR)
    mart.refine(feed, CALENDAR)
    return mart.silver(feed).read(CALENDAR)
