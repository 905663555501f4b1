"""Value-level tests for the silver and gold transformation rules. All personal data is synthetic."""

from __future__ import annotations

import pytest

from lendmart.plans import gold, silver
from lendmart.plans.gold import LabelDefinition
from lendmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_STORE_COLUMNS,
    FEEDS,
    FINANCIALS,
    LEDGER,
    LOAN_TYPES,
)
from tests.support import day, make_raw_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def cleaned(spark, feed, column, raw_values, output_columns):
    """Map each raw value of a column to its cleaned silver value, or to a tuple for multiple output columns."""
    raw_df = make_raw_df(
        spark,
        feed,
        [
            {"customer_id": index, column: value}
            for index, value in enumerate(raw_values)
        ],
    )
    outputs_by_index = {
        int(index): outputs
        for index, *outputs in collect_sorted_tuples(
            silver.clean_feed(feed, raw_df), "customer_id", *output_columns
        )
    }
    return {
        value: (
            tuple(outputs_by_index[index])
            if len(output_columns) > 1
            else outputs_by_index[index][0]
        )
        for index, value in enumerate(raw_values)
    }


@pytest.mark.parametrize(
    ("feed", "column", "results", "expected"),
    [
        (ATTRIBUTES, "age", ["age"], {"28_": 28, "2_8": 28, "-500": -500, "_": None}),
        (
            ATTRIBUTES,
            "ssn",
            ["ssn", "no_ssn"],
            {
                "000-12-3456": ("000-12-3456", 0),
                "９00-12-3456": ("９00-12-3456", 0),
                **dict.fromkeys(
                    ["000123456", "000-12-3456\n", " 000-12-3456", "", None],
                    ("None", 1),
                ),
            },
        ),
        (
            ATTRIBUTES,
            "occupation",
            ["occupation", "no_occupation"],
            {
                "_______": ("None", 1),
                "None": ("None", 1),
                "___": ("___", 0),
                None: (None, 0),
            },
        ),
        (
            FINANCIALS,
            "amount_invested_monthly",
            ["amount_invested_monthly"],
            {"__900__": 900.0, "_": None},
        ),
        (
            FINANCIALS,
            "num_of_delayed_payment",
            ["num_of_delayed_payment"],
            {"8_": None, "8": 8},
        ),
        (
            FINANCIALS,
            "monthly_balance",
            ["monthly_balance"],
            {"__12__": 0.0, "NaN": 0.0, None: 0.0, "12.5": 12.5},
        ),
        (
            FINANCIALS,
            "changed_credit_limit",
            ["changed_credit_limit"],
            {"_": 0.0, "1.5": 1.5, "1.5_": None, None: None},
        ),
        (
            FINANCIALS,
            "credit_mix",
            ["credit_mix"],
            {"_": "Unknown", "__": "__", None: None},
        ),
        (
            FINANCIALS,
            "type_of_loan",
            ["type_of_loan"],
            {None: "Not Specified", "": "Not Specified"},
        ),
        (
            FINANCIALS,
            "credit_history_age",
            ["credit_history_age_months"],
            {
                "22 Years and 1 Months": 265,
                "3 Months and 2 Years": 38,
                **dict.fromkeys(["5 Years", "5 Years AND 1 Months", "", None], 0),
                **dict.fromkeys(
                    [
                        "5 Years and",
                        "1 and 2 and 3",
                        "200000000 and 1",
                        "99999999999 and 1",
                    ]
                ),
            },
        ),
        (
            FINANCIALS,
            "payment_behaviour",
            ["payment_behaviour_spent", "payment_behaviour_value"],
            {
                "High_spent_Small_value_payments": ("High", "Small"),
                "a_spent_b_spent_c_value_payments": ("a", "b_spent_c"),
                "Low_spent_Small_value_payments ": ("Low", ""),
                "junk": ("", ""),
                None: (None, None),
            },
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_cleaning_rules(spark, feed, column, results, expected):
    assert cleaned(spark, feed, column, list(expected), results) == expected


def test_loan_flags_use_case_sensitive_substring_matching(spark):
    raw_values = [
        "Auto Loan, and Auto Loan",
        "auto loan",
        None,
        "x" * 50_000 + "Payday Loan",
    ]
    flags = cleaned(spark, FINANCIALS, "type_of_loan", raw_values, list(LOAN_TYPES))
    matched_types = [
        [name for name, flag in zip(LOAN_TYPES, flags[text]) if flag is not False]
        for text in raw_values
    ]
    assert matched_types == [["auto_loan"], [], [], ["payday_loan"]]


def test_delinquency_and_labels(spark):
    cases = [
        ("2023-07-01", "1000", "0", 0, None, 0, 0),
        ("2023-07-01", "1000", "1000", 1, "2023-06-01", 30, 1),
        ("2023-08-01", "1000", "1", 1, "2023-07-01", 31, 1),
        ("2023-07-01", "1000", "2500", 3, "2023-04-01", 91, 1),
        ("2023-03-01", "1000", "1000", 1, "2023-02-01", 28, 0),
        ("2024-03-01", "1000", "1000", 1, "2024-02-01", 29, 0),
        ("2024-03-31", "1000", "1000", 1, "2024-02-29", 31, 1),
        ("2023-07-01", "0", "0", 0, None, 0, 0),
        ("2023-07-01", "0", "500", 0, None, None, 0),
        ("2023-07-01", None, "500", 0, None, None, 0),
        ("2023-07-01", "1000", "NaN", 0, None, 0, 0),
        ("2023-07-01", "1000", "-1500", -1, None, 0, 0),
        ("2023-07-01", "0.1", "0.3", 4, "2023-03-01", 122, 1),
        ("2023-07-01", "1", "12000", 12_000, "1023-07-01", 365_243, 1),
        ("2023-07-01", "1", "12001", 12_001, None, None, 0),
        ("2023-07-01", "1e-9", "1000", 0, None, None, 0),
        ("2023-07-01", "Inf", "Inf", 0, None, None, 0),
    ]
    rows = [
        {
            "loan_id": f"{index:02}",
            "installment_num": "6.0",
            "snapshot_date": snapshot_date,
            "due_amt": due,
            "overdue_amt": overdue,
        }
        for index, (snapshot_date, due, overdue, *_) in enumerate(cases)
    ]
    ledger_df = silver.clean_loans(make_raw_df(spark, LEDGER, rows))
    metrics = [
        row[1:]
        for row in collect_sorted_tuples(
            ledger_df, "loan_id", "installments_missed", "first_missed_date", "dpd"
        )
    ]
    assert metrics == [
        (missed, first_missed and day(first_missed), dpd)
        for *_, missed, first_missed, dpd, _ in cases
    ]
    assert [
        label
        for _, label in collect_sorted_tuples(
            gold.label_store(ledger_df), "loan_id", "label"
        )
    ] == [case[-1] for case in cases]


def test_label_is_point_in_time_observation(spark):
    def make_row(loan_id, mob, overdue):
        return {
            "loan_id": loan_id,
            "installment_num": mob,
            "due_amt": 10,
            "overdue_amt": overdue,
            "snapshot_date": "2023-08-01",
        }

    rows = [
        make_row("cured", 3, 20),
        make_row("cured", 6, 0),
        make_row("ended", 5, 20),
        make_row("both", 6, 0),
        make_row("both", 6, 10),
    ]
    ledger_df = silver.clean_loans(make_raw_df(spark, LEDGER, rows))
    assert collect_sorted_tuples(gold.label_store(ledger_df), "loan_id", "label") == [
        ("both", 0),
        ("both", 1),
        ("cured", 0),
    ]
    assert collect_sorted_tuples(
        gold.label_store(ledger_df, LabelDefinition(60, 3)),
        "loan_id",
        "label",
        "label_def",
    ) == [("cured", 1, "60dpd_3mob")]


def test_feature_store_left_joins_other_feeds_to_attributes(spark):
    def make_silver_df(feed, column, *rows):
        records = [
            {
                "customer_id": customer_id,
                "snapshot_date": f"2023-{month}-01",
                column: value,
            }
            for customer_id, month, value in rows
        ]
        return silver.clean_feed(feed, make_raw_df(spark, feed, records))

    features_df = gold.feature_store(
        make_silver_df(
            ATTRIBUTES,
            "age",
            ("twice", 1, 1),
            ("clicks", 1, 2),
            (None, 1, 3),
            ("other month", 1, 4),
        ),
        make_silver_df(
            FINANCIALS,
            "num_of_loan",
            ("twice", 1, 1),
            ("twice", 1, 2),
            (None, 1, 3),
            ("other month", 2, 4),
            ("CLICKS", 1, 5),
        ),
        make_silver_df(
            CLICKSTREAM,
            "fe_1",
            ("twice", 1, 1),
            ("twice", 1, 2),
            ("clicks", 1, 3),
            ("visitor", 1, 4),
        ),
    )
    assert features_df.dtypes == list(FEATURE_STORE_COLUMNS.items())
    assert collect_sorted_tuples(
        features_df, "age", "num_of_loan", "auto_loan", "fe_1"
    ) == [
        *[(1, loans, False, clicks) for loans in (1, 2) for clicks in (1, 2)],
        (2, None, None, 3),
        (3, None, None, None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_matches_declared_schema(spark, feed):
    assert silver.clean_feed(feed, make_raw_df(spark, feed, [{}])).dtypes == list(
        feed.silver_columns.items()
    )
