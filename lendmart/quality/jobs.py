"""Data quality jobs that run on `data_dir`, an archive of the raw feeds.

Jobs that read neither raw nor late-arriving rows also accept a datamart root as `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.months import CALENDAR, Months
from lendmart.operators.conform import select_snapshots
from lendmart.plans.corrections import with_delivery_id
from lendmart.plans.silver import get_latest_changes
from lendmart.plans.views import DerivedViews
from lendmart.quality import feeds, identity, keys, ledger, training
from lendmart.runtime import make_scratch_path
from lendmart.schemas import ATTRIBUTES, LEDGER
from lendmart.sources.archive import Archive


def dropped_rows_report(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    folder: str | None = None,
) -> DataFrame:
    """Count raw rows by outcome: loaded into bronze, or quarantined in `folder` for failing date validation."""
    folder = folder or make_scratch_path(spark, "dropped-rows")
    return feeds.build_dropped_rows_report(
        Archive(spark, data_dir).feeds(), months, folder
    )


def cast_failure_report(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Count missing, repaired and lost values per column and month."""
    return feeds.build_cast_failure_report(Archive(spark, data_dir).feeds(), months)


def duplicate_key_report(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report duplicate keys in each silver table."""
    return keys.build_duplicate_key_report(
        DerivedViews.at(spark, data_dir, months).silver_tables()
    )


def feature_join_coverage(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report monthly join coverage of financials and clickstream against attributes."""
    return keys.compute_feature_join_coverage(
        *DerivedViews.at(spark, data_dir, months).customer_tables(), months
    )


def ledger_gaps(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report the months missing from each loan's ledger and whether they leave the loan unlabelled."""
    return ledger.ledger_gaps(DerivedViews.at(spark, data_dir, months).silver(LEDGER))


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report ledger values that do not reconcile with the previous month."""
    return ledger.ledger_reconciliation(
        DerivedViews.at(spark, data_dir, months).validated_ledger()
    )


def label_restatements(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report labels that are added, removed or flipped by late-arriving ledger rows."""
    late_df = select_snapshots(Archive(spark, data_dir).late_rows(LEDGER), months)
    changes_df = with_delivery_id(get_latest_changes(LEDGER, late_df))
    return ledger.label_restatements(
        DerivedViews.at(spark, data_dir, months).silver(LEDGER), changes_df
    )


def label_coverage(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report each cohort's labelled and unlabelled loans, with reasons, to detect selection bias."""
    return training.compute_label_coverage(
        DerivedViews.at(spark, data_dir, months).silver(LEDGER), max(months)
    )


def feature_staleness(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Report the age and completeness of the features joined to the training labels."""
    return training.compute_feature_staleness(
        DerivedViews.at(spark, data_dir, months).labels_with_features()
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Cluster customer IDs that are linked by shared social security numbers."""
    return identity.find_identity_clusters(
        DerivedViews.at(spark, data_dir, months).silver(ATTRIBUTES)
    )
