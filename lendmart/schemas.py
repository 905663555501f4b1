"""Schemas for the four source feeds and the tables derived from them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

SNAPSHOT_DATE = "snapshot_date"
CUSTOMER_KEY = ("customer_id", SNAPSHOT_DATE)
LOAN_KEY = ("loan_id", SNAPSHOT_DATE)

# Metadata columns on late-arriving rows; together they order a key's deliveries from oldest to newest.
DELIVERY_COLUMNS = {"received_at": "timestamp", "delivery_id": "bigint"}

# The same columns as stored on merged rows, prefixed to avoid colliding with a feed's own `delivery_id`.
MERGE_COLUMNS = {f"merged_{name}": dtype for name, dtype in DELIVERY_COLUMNS.items()}


@dataclass(frozen=True)
class Feed:
    """A source feed's schema: its required columns and the columns derived from them in silver."""

    name: str
    key: tuple[str, ...] = field(repr=False)
    declared: Mapping[str, str] = field(compare=False, repr=False)
    derived: Mapping[str, str] = field(compare=False, repr=False, default_factory=dict)

    @property
    def silver_columns(self) -> dict[str, str]:
        return {**self.declared, **self.derived}

    @property
    def value_columns(self) -> tuple[str, ...]:
        """The non-key silver columns."""
        return tuple(name for name in self.silver_columns if name not in self.key)


CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))

# Maps each flag column to its loan type as it appears in `type_of_loan`.
LOAN_TYPES = {
    "credit_builder_loan": "Credit-Builder Loan",
    "home_equity_loan": "Home Equity Loan",
    "mortgage_loan": "Mortgage Loan",
    "auto_loan": "Auto Loan",
    "personal_loan": "Personal Loan",
    "student_loan": "Student Loan",
    "payday_loan": "Payday Loan",
    "debt_consolidation_loan": "Debt Consolidation Loan",
}

# Feed columns are listed in source file order, with their silver data types.
CLICKSTREAM = Feed(
    "clickstream",
    CUSTOMER_KEY,
    declared={
        **dict.fromkeys(CLICK_MEASURES, "int"),
        "customer_id": "string",
        "snapshot_date": "date",
    },
)

ATTRIBUTES = Feed(
    "attributes",
    CUSTOMER_KEY,
    declared={
        "customer_id": "string",
        "name": "string",
        "age": "int",
        "ssn": "string",
        "occupation": "string",
        "snapshot_date": "date",
    },
    derived={"no_ssn": "int", "no_occupation": "int"},
)

FINANCIALS = Feed(
    "financials",
    CUSTOMER_KEY,
    declared={
        "customer_id": "string",
        "annual_income": "float",
        "monthly_inhand_salary": "float",
        "num_bank_accounts": "int",
        "num_credit_card": "int",
        "interest_rate": "int",
        "num_of_loan": "int",
        "type_of_loan": "string",
        "delay_from_due_date": "int",
        "num_of_delayed_payment": "int",
        "changed_credit_limit": "float",
        "num_credit_inquiries": "float",
        "credit_mix": "string",
        "outstanding_debt": "float",
        "credit_utilization_ratio": "float",
        "credit_history_age": "string",
        "payment_of_min_amount": "string",
        "total_emi_per_month": "float",
        "amount_invested_monthly": "float",
        "payment_behaviour": "string",
        "monthly_balance": "float",
        "snapshot_date": "date",
    },
    derived={
        **dict.fromkeys(LOAN_TYPES, "boolean"),
        "credit_history_age_months": "int",
        "payment_behaviour_spent": "string",
        "payment_behaviour_value": "string",
    },
)

LEDGER = Feed(
    "loan_daily",
    LOAN_KEY,
    declared={
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "date",
        "tenure": "int",
        "installment_num": "int",
        "loan_amt": "float",
        "due_amt": "float",
        "paid_amt": "float",
        "overdue_amt": "float",
        "balance": "float",
        "snapshot_date": "date",
    },
    derived={
        "mob": "int",
        "installments_missed": "int",
        "first_missed_date": "date",
        "dpd": "int",
    },
)

FEEDS = (CLICKSTREAM, ATTRIBUTES, FINANCIALS, LEDGER)


def get_feed(name: str) -> Feed:
    """Look up a feed in `FEEDS`, falling back to an empty schema, which is sufficient for bronze ingestion."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(f"a table's name must be a plain folder name, got {name!r}")
    return next(
        (feed for feed in FEEDS if feed.name == name), Feed(name, key=(), declared={})
    )


# Feature store feeds in join order; the first is the driving table of the left joins.
CUSTOMER_FEEDS = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)

LABEL_COLUMNS = (
    "loan_id",
    "customer_id",
    "label",
    "label_def",
    "loan_start_date",
    SNAPSHOT_DATE,
)

FEATURE_STORE_COLUMNS = {
    name: dtype
    for feed in CUSTOMER_FEEDS
    for name, dtype in feed.silver_columns.items()
}

PERSONAL_COLUMNS = ("name", "ssn")

# High-cardinality columns whose values are nearly unique within a month.
IDENTIFYING_COLUMNS = ("loan_id", "customer_id", *PERSONAL_COLUMNS)

# Model input features: all feature store columns except the key and PII.
FEATURES = tuple(
    name
    for name in FEATURE_STORE_COLUMNS
    if name not in (*CUSTOMER_KEY, *PERSONAL_COLUMNS)
)
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if FEATURE_STORE_COLUMNS[name] in ("int", "float")
)
