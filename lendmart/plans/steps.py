"""Run individual datamart steps, each over a full archived feed.

Use these to inspect a rule's effect on the data before changing it. Cleaning steps return each
row's key with the raw and cleaned values; storage steps return the data they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.casts import lenient_cast
from lendmart.months import CALENDAR, generate_month_starts
from lendmart.months import build_month_calendar as calendar_table
from lendmart.operators.conform import select_snapshots
from lendmart.operators.joins import skew_aware_left_join
from lendmart.plans import gold, silver
from lendmart.plans.inventory import inventory
from lendmart.plans.jobs import create_empty_datamart, restore_silver
from lendmart.plans.views import DerivedViews
from lendmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_KEY,
    FINANCIALS,
    LEDGER,
    LOAN_KEY,
    LOAN_TYPES,
    SNAPSHOT_DATE,
    Feed,
)
from lendmart.sources.archive import Archive

LAST_QUARTER = CALENDAR[-3:]


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months a full ledger backfill would cover, from its earliest date to its latest."""
    dates_df = (
        Archive(spark, data_dir)
        .feed(LEDGER)
        .select(lenient_cast(SNAPSHOT_DATE, "date").alias("day"))
    )
    min_date, max_date = dates_df.agg(F.min("day"), F.max("day")).first()
    return calendar_table(
        spark, generate_month_starts(min_date, max_date) if min_date else []
    )


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ledger rows whose snapshot date exactly matches a date in `CALENDAR`."""
    return select_snapshots(Archive(spark, data_dir).feed(LEDGER), CALENDAR)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and month, reporting 0 for empty months."""
    feeds = Archive(spark, data_dir).feeds()
    dates_by_table = {
        ("raw", feed.name): select_snapshots(df.select(SNAPSHOT_DATE), CALENDAR)
        for feed, df in feeds.items()
    }
    return inventory(spark, dates_by_table, CALENDAR).select(
        "table_name", SNAPSHOT_DATE, "row_count"
    )


def csv_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the financials feed as monthly CSV snapshots and read it back."""
    mart = create_empty_datamart(spark)
    mart.land(FINANCIALS, Archive(spark, data_dir).feed(FINANCIALS), CALENDAR)
    return mart.bronze(FINANCIALS).read()


def csv_snapshot_scan(
    spark: SparkSession, data_dir: str, months: Sequence = CALENDAR
) -> DataFrame:
    """Read the given months of the bronze clickstream, listing and scanning only their partitions."""
    mart = create_empty_datamart(spark)
    mart.land(CLICKSTREAM, Archive(spark, data_dir).feed(CLICKSTREAM), CALENDAR)
    return mart.bronze(CLICKSTREAM).read(months)


def parquet_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last quarter of the silver attributes and read the table back; the write is idempotent."""
    table = restore_silver(spark, data_dir, [ATTRIBUTES]).silver(ATTRIBUTES)
    table.replace(
        DerivedViews.of_archive(spark, data_dir).silver(ATTRIBUTES), LAST_QUARTER
    )
    return table.read()


def parquet_snapshot_scan(
    spark: SparkSession, data_dir: str, months: Sequence = CALENDAR
) -> DataFrame:
    """Read the given months of the silver ledger, listing and scanning only their partitions."""
    return restore_silver(spark, data_dir, [LEDGER]).silver(LEDGER).read(months)


def strip_numeric_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip underscores from four numeric financials columns before casting them."""
    columns = [
        name for name in silver.STRIP_UNDERSCORE_COLUMNS if name in FINANCIALS.declared
    ]
    return _clean_with_raw_columns(spark, data_dir, FINANCIALS, columns, columns)


def validate_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace malformed SSNs with 'None'."""
    return _clean_with_raw_columns(spark, data_dir, ATTRIBUTES, ["ssn"], ["ssn"])


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel value in `credit_mix` with 'Unknown'."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["credit_mix"], ["credit_mix"]
    )


def sentinel_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel value in `changed_credit_limit` with 0."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["changed_credit_limit"], ["changed_credit_limit"]
    )


def coerce_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `monthly_balance`, defaulting to 0 when it is missing or unparseable."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["monthly_balance"], ["monthly_balance"]
    )


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of loan types, which are 'Not Specified' when missing."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["type_of_loan"], ["type_of_loan"]
    )


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing, unparseable or NaN values in the ledger's numeric columns with 0."""
    return _clean_with_raw_columns(
        spark,
        data_dir,
        LEDGER,
        silver.LEDGER_NUMERIC_COLUMNS,
        silver.LEDGER_NUMERIC_COLUMNS,
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing SSNs and placeholder occupations."""
    return _clean_with_raw_columns(
        spark, data_dir, ATTRIBUTES, ["ssn", "occupation"], ["no_ssn", "no_occupation"]
    )


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode `type_of_loan` into eight flag columns."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["type_of_loan"], LOAN_TYPES
    )


def duration_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert `credit_history_age` to a number of months."""
    return _clean_with_raw_columns(
        spark,
        data_dir,
        FINANCIALS,
        ["credit_history_age"],
        ["credit_history_age_months"],
    )


def extract_spend_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the spending level from `payment_behaviour`."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["payment_behaviour"], ["payment_behaviour_spent"]
    )


def extract_payment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payment size from `payment_behaviour`."""
    return _clean_with_raw_columns(
        spark, data_dir, FINANCIALS, ["payment_behaviour"], ["payment_behaviour_value"]
    )


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month on book (MOB) for each ledger row."""
    return _clean_with_raw_columns(
        spark, data_dir, LEDGER, ["installment_num"], ["mob"]
    )


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the number of missed installments for each ledger row."""
    return _clean_with_raw_columns(
        spark, data_dir, LEDGER, ["overdue_amt", "due_amt"], ["installments_missed"]
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date of the oldest unpaid installment for each ledger row."""
    return _clean_with_raw_columns(
        spark, data_dir, LEDGER, ["overdue_amt", "due_amt"], ["first_missed_date"]
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the days past due (DPD) for each ledger row."""
    return _clean_with_raw_columns(
        spark, data_dir, LEDGER, ["overdue_amt", "due_amt"], ["dpd"]
    )


def mob_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver ledger to the month on book at which labels are assigned."""
    return gold.filter_by_mob(
        DerivedViews.of_archive(spark, data_dir).silver(LEDGER),
        gold.DEFAULT_LABEL_DEFINITION.mob,
    )


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the rows from `mob_filter`, keeping the days past due that determine each label."""
    return gold.with_label(
        mob_filter(spark, data_dir), gold.DEFAULT_LABEL_DEFINITION
    ).select(*LOAN_KEY, "dpd", "label")


def label_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label definition recorded with each label."""
    return label_projection(spark, data_dir).select(*LOAN_KEY, "label_def")


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store without writing it."""
    return DerivedViews.of_archive(spark, data_dir).label_store()


def snapshot_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the silver attributes to the financials on customer and month."""
    attributes, financials = (
        DerivedViews.of_archive(spark, data_dir)
        .silver_tables([ATTRIBUTES, FINANCIALS])
        .values()
    )
    return skew_aware_left_join(attributes, [financials], CUSTOMER_KEY)


def spine_multi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each feature row matched financials and clickstream; either can match without the other."""
    attributes, *right_dfs = (
        df.select(*CUSTOMER_KEY)
        for df in DerivedViews.of_archive(spark, data_dir).customer_tables()
    )
    flag_columns = ("has_financials", "has_clickstream")
    flagged_dfs = [
        df.withColumn(flag, F.lit(True)) for df, flag in zip(right_dfs, flag_columns)
    ]
    return skew_aware_left_join(attributes, flagged_dfs, CUSTOMER_KEY).fillna(False)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store without writing it."""
    return DerivedViews.of_archive(spark, data_dir).feature_store()


def _clean_with_raw_columns(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    raw: Sequence[str],
    results: Sequence[str],
) -> DataFrame:
    """Clean the full feed with no date filter, keeping copies of the `raw` columns; Spark prunes unused columns."""
    raw_columns = {f"raw_{name}": F.col(name) for name in raw}
    cleaned_df = silver.clean_feed(
        feed, Archive(spark, data_dir).feed(feed).withColumns(raw_columns)
    )
    return cleaned_df.select(*feed.key, *raw_columns, *results)
