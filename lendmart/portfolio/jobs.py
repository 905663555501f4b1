"""Portfolio report jobs. `data_dir` is either a datamart root or an archive of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.months import CALENDAR, Months
from lendmart.plans.validation import validated_features
from lendmart.plans.views import DerivedViews
from lendmart.portfolio import (
    buckets,
    cohorts,
    default_rates,
    exposure,
    movements,
    provisions,
    repayment,
)
from lendmart.runtime import materialize


def vintage_curves(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute current and ever-delinquent rates by loan cohort and month on book."""
    return cohorts.vintage_curves(_load_validated_ledger(spark, data_dir, months))


def default_survival_curve(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Estimate the share of loans that have not yet reached 90 days past due, by loan term."""
    return cohorts.compute_default_survival_curve(
        _load_validated_ledger(spark, data_dir, months)
    )


def delinquency_buckets(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Aggregate the loan book by month and days-past-due bucket."""
    return buckets.compute_delinquency_buckets(
        _load_validated_ledger(spark, data_dir, months)
    )


def roll_rates(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute month-over-month roll rates between delinquency buckets."""
    return buckets.compute_roll_rates(
        _load_validated_ledger(spark, data_dir, months), max(months)
    )


def delinquency_forecast(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Forecast the bucket distribution of each cohort's open loans over the next twelve months."""
    return buckets.forecast_delinquency(
        _load_validated_ledger(spark, data_dir, months), max(months)
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute the provision for each open loan from its stage, its balance and the observed roll rates."""
    return provisions.compute_expected_credit_loss(
        _load_validated_ledger(spark, data_dir, months), max(months)
    )


def loan_book_movements(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute the monthly balance roll-forward: originations, repayments and exits by type."""
    return movements.compute_loan_book_movements(
        _load_validated_ledger(spark, data_dir, months), min(months), max(months)
    )


def delinquency_episodes(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Find each loan's delinquency episodes, with their duration, severity and outcome."""
    return repayment.delinquency_episodes(
        _load_validated_ledger(spark, data_dir, months), max(months)
    )


def installment_settlement(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Determine when each installment was settled, allocating payments oldest first (FIFO)."""
    return repayment.installment_settlement(
        _load_validated_ledger(spark, data_dir, months)
    )


def customer_exposure(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Aggregate the ledger by customer and month."""
    return exposure.customer_exposure(_load_validated_ledger(spark, data_dir, months))


def exposure_concentration(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute borrower concentration metrics for each month's loan book."""
    return exposure.compute_exposure_concentration(
        exposure.customer_exposure(_load_validated_ledger(spark, data_dir, months))
    )


def top_overdue_customers(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Return the top 100 customers by overdue amount per month, with occupation and credit mix."""
    views = DerivedViews.at(spark, data_dir, months)
    top_customers_df = materialize(
        exposure.rank_top_overdue_customers(views.validated_ledger()), "top-overdue"
    )
    # At most 100 customers per month, so broadcast their ids and validate and shuffle only their features.
    customer_ids_df = F.broadcast(top_customers_df.select("customer_id"))
    filtered_dfs = (
        df.join(customer_ids_df, "customer_id", "left_semi")
        for df in views.customer_tables()
    )
    return exposure.with_latest_profile(
        top_customers_df, validated_features(*filtered_dfs)
    )


def segment_default_rates(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute default rates by occupation, credit mix and spending level, with subtotals."""
    return default_rates.compute_segment_default_rates(
        DerivedViews.at(spark, data_dir, months).labels_with_features()
    )


def loan_type_default_rates(
    spark: SparkSession, data_dir: str, months: Months = CALENDAR
) -> DataFrame:
    """Compute default rates by the loan types the borrower already held, individually and in pairs."""
    return default_rates.compute_loan_type_default_rates(
        DerivedViews.at(spark, data_dir, months).labels_with_features()
    )


def _load_validated_ledger(
    spark: SparkSession, data_dir: str, months: Months
) -> DataFrame:
    return DerivedViews.at(spark, data_dir, months).validated_ledger()
