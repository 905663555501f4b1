"""Label and feature jobs. `data_dir` is either a datamart root or an archive of the raw feeds."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendmart.features import borrowers, customers, labels, masking
from lendmart.months import CALENDAR, Months
from lendmart.plans.gold import LabelDefinition
from lendmart.plans.views import DerivedViews
from lendmart.runtime import make_scratch_path
from lendmart.schemas import ATTRIBUTES, CLICKSTREAM, LEDGER
from lendmart.sources.published import publish, read_published
from lendmart.sources.snapshots import SnapshotTable

SECRET_ENV_VAR = "LENDMART_MASKING_SECRET"


def label_definition_grid(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    definitions: Sequence[LabelDefinition] = labels.DEFINITION_GRID,
    folder: str | None = None,
) -> DataFrame:
    """Build labels for several definitions of default and write them to `folder`, partitioned by definition."""
    ledger = DerivedViews.at(spark, data_dir, months).silver(LEDGER)
    return labels.write_label_grid(
        ledger, definitions, folder or make_scratch_path(spark, "label-grid")
    )


def ever_late_labels(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Flag loans that were ever 30 days past due by month 6 on book, alongside the point-in-time label."""
    return labels.build_ever_late_labels(
        DerivedViews.at(spark, data_dir, months).validated_ledger()
    )


def latest_customer_features(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    folder: str | None = None,
) -> DataFrame:
    """Publish the serving table with the latest row per customer, replacing the previous version in `folder`."""
    latest = customers.latest_customer_features(
        DerivedViews.at(spark, data_dir, months).validated_features()
    )
    folder = folder or make_scratch_path(spark, "serving-features")
    publish(latest, folder)
    return read_published(spark, folder)


def masked_feature_store(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    secret: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the feature store with name and SSN replaced by a masked SSN and an SSN token.

    `secret` defaults to the LENDMART_MASKING_SECRET environment variable.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_ENV_VAR}")
    masked = masking.mask_pii(
        DerivedViews.at(spark, data_dir, months).feature_store(), secret
    )
    table = SnapshotTable(
        spark, folder or make_scratch_path(spark, "masked-features"), masked.columns
    )
    table.replace(masked, months)
    return table.read(months)


def attribute_history(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Return the change history of each customer's name, SSN and occupation."""
    return customers.attribute_history(
        DerivedViews.at(spark, data_dir, months).silver(ATTRIBUTES)
    )


def clickstream_trailing_features(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute trailing six-month averages of each customer's clickstream metrics."""
    return customers.clickstream_trailing_features(
        DerivedViews.at(spark, data_dir, months).silver(CLICKSTREAM)
    )


def borrower_history_features(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Summarize the borrower's repayment history before each loan's start date."""
    return borrowers.build_borrower_history_features(
        DerivedViews.at(spark, data_dir, months).validated_ledger()
    )


def affordability_features(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute debt burden ratios per customer and month, with their change and percentile."""
    return customers.affordability_features(
        DerivedViews.at(spark, data_dir, months).validated_features()
    )
