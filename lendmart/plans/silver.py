"""Silver layer: clean and cast each feed and derive its row-level metrics.

Cleaning is row-by-row, so it needs no shuffle, drops no rows and can process a range of months
in one pass. Undeclared columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lendmart.functions import delinquency
from lendmart.functions.casts import to_double_or_default
from lendmart.functions.cleaning import (
    replace_sentinel,
    sentinel_flag,
    remove_substring,
    match_or_default,
)
from lendmart.functions.text import (
    parse_duration_months,
    extract_fields,
    multi_hot_encode,
)
from lendmart.operators.conform import conform_to_schema, require_columns
from lendmart.operators.upsert import get_latest_per_key
from lendmart.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from lendmart.runtime import apply_session_defaults
from lendmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    DELIVERY_COLUMNS,
    FINANCIALS,
    LEDGER,
    LOAN_TYPES,
    MERGE_COLUMNS,
    SNAPSHOT_DATE,
    Feed,
)

# Placeholders used by the source systems, and the values silver stores for missing data.
OCCUPATION_PLACEHOLDER = "_______"
VALUE_PLACEHOLDER = "_"
MISSING_MARKER = "None"
UNKNOWN_CREDIT_MIX = "Unknown"
DEFAULT_LOAN_TYPE = "Not Specified"

# NNN-NN-NNNN, accepting any Unicode decimal digits.
SSN_PATTERN = r"\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}"

# Extract the spend level and payment size from values such as 'Low_spent_Small_value_payments'.
PAYMENT_BEHAVIOUR_PATTERNS = {
    "payment_behaviour_spent": r"(?s)\A(.*?)_spent_",
    "payment_behaviour_value": r"(?s)\A(?>.*?_spent_)(.*)_value_payments\z",
}

# Numeric columns to strip stray underscores from. In other numeric columns, underscores make the value unparseable.
STRIP_UNDERSCORE_COLUMNS = (
    "age",
    "annual_income",
    "num_of_loan",
    "outstanding_debt",
    "amount_invested_monthly",
)

# Numeric columns where the placeholder means zero.
ZERO_PLACEHOLDER_COLUMNS = ("changed_credit_limit",)

# Numeric columns where null and NaN are filled with zero.
LEDGER_NUMERIC_COLUMNS = tuple(
    name for name, dtype in LEDGER.declared.items() if dtype in ("int", "float")
)


def build_numeric_repairs(feed: Feed) -> dict[str, Column]:
    """Return the string cleanup expressions to apply to the feed's numeric columns before casting."""
    repairs = {
        name: remove_substring(name, "_")
        for name in STRIP_UNDERSCORE_COLUMNS
        if name in feed.declared
    }
    repairs |= {
        name: replace_sentinel(name, VALUE_PLACEHOLDER, "0")
        for name in ZERO_PLACEHOLDER_COLUMNS
        if name in feed.declared
    }
    return repairs


def clean_clickstream(rows: DataFrame) -> DataFrame:
    """Cast the twenty clickstream metrics without repairing or imputing any values."""
    return conform_to_schema(rows, CLICKSTREAM.declared)


def clean_attributes(rows: DataFrame) -> DataFrame:
    """Clean ages, and replace and flag malformed SSNs and placeholder occupations.

    A null SSN is flagged but a null occupation is not. Implausible ages are left unchanged.
    """
    require_columns(rows, ATTRIBUTES.declared)
    repairs = {
        **build_numeric_repairs(ATTRIBUTES),
        "ssn": match_or_default("ssn", SSN_PATTERN, MISSING_MARKER),
        "occupation": replace_sentinel(
            "occupation", OCCUPATION_PLACEHOLDER, MISSING_MARKER
        ),
    }
    flags = {
        "no_ssn": sentinel_flag("ssn", MISSING_MARKER),
        "no_occupation": sentinel_flag("occupation", MISSING_MARKER),
    }
    return conform_to_schema(
        rows.withColumns(repairs), ATTRIBUTES.declared
    ).withColumns(flags)


def clean_financials(rows: DataFrame) -> DataFrame:
    """Clean and cast the financials, and extract features from their three free-text columns."""
    require_columns(rows, FINANCIALS.declared)
    repairs = {
        **build_numeric_repairs(FINANCIALS),
        "credit_mix": replace_sentinel(
            "credit_mix", VALUE_PLACEHOLDER, UNKNOWN_CREDIT_MIX
        ),
        "monthly_balance": to_double_or_default("monthly_balance", 0.0).cast("float"),
    }
    text_features = {
        **multi_hot_encode("type_of_loan", LOAN_TYPES),
        "credit_history_age_months": parse_duration_months("credit_history_age"),
        **extract_fields("payment_behaviour", PAYMENT_BEHAVIOUR_PATTERNS),
    }
    typed_df = conform_to_schema(rows.withColumns(repairs), FINANCIALS.declared)
    return typed_df.fillna({"type_of_loan": DEFAULT_LOAN_TYPE}).withColumns(
        text_features
    )


def clean_loans(rows: DataFrame) -> DataFrame:
    """Cast the ledger to its schema and derive months on book (`mob`) and days past due (`dpd`).

    `dpd` counts calendar days, so one missed installment as of 1 March is only 28 or 29 days past due.
    """
    return (
        conform_to_schema(rows, LEDGER.declared)
        .fillna(0, list(LEDGER_NUMERIC_COLUMNS))
        .withColumns(
            {
                "mob": delinquency.months_on_book("installment_num"),
                "installments_missed": delinquency.installments_missed(
                    "overdue_amt", "due_amt"
                ),
            }
        )
        .withColumn(
            "first_missed_date",
            delinquency.first_missed_date(SNAPSHOT_DATE, "installments_missed"),
        )
        .withColumn(
            "dpd",
            delinquency.days_past_due(
                SNAPSHOT_DATE, "first_missed_date", "overdue_amt"
            ),
        )
    )


CLEANERS = {
    CLICKSTREAM: clean_clickstream,
    ATTRIBUTES: clean_attributes,
    FINANCIALS: clean_financials,
    LEDGER: clean_loans,
}


def clean_feed(
    feed: Feed, rows: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Clean raw or bronze rows with the feed's built-in rules, plus any `rules` that apply to its columns."""
    apply_session_defaults(rows.sparkSession)
    if rules != DEFAULT_CLEANING_RULES:
        require_columns(rows, feed.declared)
        columns_to_zero = rules.also_zeroed.union(
            ZERO_PLACEHOLDER_COLUMNS
        ).intersection(feed.declared)
        columns_to_strip = rules.also_underscored.intersection(feed.declared)
        rows = rows.withColumns(
            {
                name: replace_sentinel(name, VALUE_PLACEHOLDER, "0")
                for name in columns_to_zero
            }
        )
        rows = rows.withColumns(
            {name: remove_substring(name, "_") for name in columns_to_strip}
        )
    return CLEANERS[feed](rows)


def get_latest_changes(
    feed: Feed, late_rows: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Clean late-arriving rows and keep the latest delivery per non-null key, with `MERGE_COLUMNS`. Requires a shuffle."""
    changes = clean_feed(feed, late_rows, rules).withColumnsRenamed(
        dict(zip(DELIVERY_COLUMNS, MERGE_COLUMNS))
    )
    return get_latest_per_key(
        changes.dropna(subset=list(feed.key)), feed.key, tuple(MERGE_COLUMNS)
    )
