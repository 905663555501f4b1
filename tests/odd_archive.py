"""Generate a small archive in which nearly every row is dirty or an edge case.

All names, social security numbers and corrupted values are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendmart.months import generate_month_starts
from lendmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    LOAN_TYPES,
    Feed,
)
from lendmart.sources.archive import BRANCH_LINES_TABLE, FEED_TABLES

MONTHS = [
    month.isoformat() for month in generate_month_starts("2022-11-01", "2025-02-01")
]

DIRTY_VALUES = {
    "int": [
        None,
        "",
        " 7 ",
        "3.7",
        "-3.7",
        ".5",
        "+4",
        "8_",
        "1e2",
        "err",
        "-",
        "2147483647",
        "2147483648",
        "007",
    ],
    "float": [
        None,
        "",
        " 1.5\t",
        "NaN",
        "-nan",
        "Inf",
        "-infinity",
        "1e39",
        "1e-3",
        "_",
        "1_0",
        "1.5f",
        "0",
        "-0.0",
        "-20",
    ],
    "date": [
        None,
        "",
        "2023-02-30",
        "01/03/2023",
        "2023-3",
        "2024",
        " 2023-5-1 ",
        "2024-06-01T10:00",
        "2023-07-15",
        "x",
    ],
    "string": [
        None,
        "",
        " ",
        "_",
        "None",
        "_______",
        'a "quoted", name',
        "back\\slash\\",
        "two\r\nlines",
        "Zoë 李",
    ],
}

TEXT_VALUES = {
    "name": ["Ana Test", "Bo Test"],
    "occupation": ["Clerk", "Pilot", "_______"],
    "credit_mix": ["Good", "Bad", "_"],
    "payment_of_min_amount": ["Yes", "No"],
    "type_of_loan": [
        *LOAN_TYPES.values(),
        "Auto Loan, Payday Loan, and Auto Loan",
        "auto loan",
    ],
    "credit_history_age": [
        "7 Years and 3 Months",
        "12 Years and 0 Months",
        "5 Years",
        "1 and",
        "999999999 and 1",
    ],
    "payment_behaviour": [
        "Low_spent_Small_value_payments",
        "High_spent_Large_value_payments",
        "a_spent_b_spent_c",
        "junk",
    ],
}


def write_dirty_archive(output_dir: Path, size: int = 40, seed: int = 11) -> None:
    """Write all archive tables for `size` customers. A size of 0 produces empty tables."""
    rng = random.Random(seed)
    customers = [
        "C0",
        "c0",
        "C0 ",
        "Ç1",
        "😀",
        *(f"C{number}" for number in range(2, size)),
    ][:size]
    customer_months = [
        (customer, month) for customer in customers for month in rng.sample(MONTHS, 8)
    ]
    rows_by_feed = {
        feed: _generate_customer_rows(rng, feed, customer_months)
        for feed in (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
    }
    rows_by_feed[LEDGER] = _generate_ledger_rows(rng, customers)

    for feed, clean_rows in rows_by_feed.items():
        schema = pa.schema([(name, pa.string()) for name in feed.declared])
        dirty_rows = _add_duplicates(
            rng, feed, [_inject_dirty_values(rng, feed, row) for row in clean_rows]
        )
        pq.write_table(
            pa.Table.from_pylist(dirty_rows, schema),
            output_dir / f"{FEED_TABLES[feed]}.parquet",
        )
        if feed in (LEDGER, FINANCIALS):
            delivery_fields = [
                ("delivery_id", pa.int64()),
                ("received_at", pa.timestamp("us", "UTC")),
            ]
            late_table = pa.Table.from_pylist(
                _generate_late_rows(rng, feed, clean_rows),
                pa.schema([*delivery_fields, *schema]),
            )
            pq.write_table(late_table, output_dir / f"{FEED_TABLES[feed]}_late.parquet")

    schema = pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            _generate_branch_lines(rng, rows_by_feed[FINANCIALS]), schema
        ),
        output_dir / f"{BRANCH_LINES_TABLE}.parquet",
    )


def _generate_customer_rows(
    rng: random.Random, feed: Feed, customer_months: list[tuple[str, str]]
) -> list[dict]:
    def generate_value(name: str, dtype: str) -> str:
        if name == "ssn":
            return rng.choice(
                [
                    f"900-00-{rng.randrange(400):04}",
                    "000-00-0000",
                    "９00-00-0001",
                    *["bad"] * 4,
                ]
            )
        if dtype == "string":
            return rng.choice(TEXT_VALUES[name])
        return (
            str(rng.randrange(-5, 60))
            if dtype == "int"
            else f"{rng.uniform(1, 5000):.2f}"
        )

    non_key_columns = {
        name: dtype for name, dtype in feed.declared.items() if name not in feed.key
    }
    return [
        {
            "customer_id": customer,
            "snapshot_date": month,
            **{
                name: generate_value(name, dtype)
                for name, dtype in non_key_columns.items()
            },
        }
        for customer, month in customer_months
        if rng.random() < 0.85
    ]


def _generate_ledger_rows(rng: random.Random, customers: list[str]) -> list[dict]:
    rows = []
    for loan_index in range(3 * len(customers)):
        # Skewed key: the first customer is a pooled account with a third of the loans.
        customer = customers[0] if loan_index % 3 == 0 else rng.choice(customers)
        start_index = rng.randrange(len(MONTHS) - 3)
        tenure = rng.choice([6, 12])
        due = rng.choice([0.1, 250])
        overdue = 0
        for installment, month in enumerate(
            MONTHS[start_index : start_index + tenure + 1]
        ):
            paid = (
                rng.choice([due, due, due, 0, due + overdue, 2 * due])
                if installment
                else 0
            )
            overdue += due - paid if installment else 0
            amounts = {
                "loan_amt": due * tenure,
                "due_amt": due if installment else 0,
                "paid_amt": paid,
                "overdue_amt": overdue,
            }
            amounts["balance"] = due * (tenure - installment) + overdue
            row = {
                "loan_id": f"L{loan_index}",
                "customer_id": customer,
                "loan_start_date": MONTHS[start_index],
                "snapshot_date": month,
            }
            row |= {"tenure": str(tenure), "installment_num": str(installment)}
            if rng.random() < 0.93:
                rows.append(
                    row | {name: f"{amount:.2f}" for name, amount in amounts.items()}
                )
    return rows


def _inject_dirty_values(
    rng: random.Random, feed: Feed, row: dict, rate: float = 0.04
) -> dict:
    return {
        name: rng.choice(DIRTY_VALUES[dtype]) if rng.random() < rate else row[name]
        for name, dtype in feed.declared.items()
    }


def _add_duplicates(rng: random.Random, feed: Feed, rows: list[dict]) -> list[dict]:
    exact_duplicates = [row for row in rows if rng.random() < 0.08] + rows[:1] * 5
    conflicting_duplicates = [
        _inject_dirty_values(rng, feed, row, 0.1) for row in rows if rng.random() < 0.06
    ]
    all_rows = rows + exact_duplicates + conflicting_duplicates
    return rng.sample(all_rows, len(all_rows))


def _generate_late_rows(rng: random.Random, feed: Feed, rows: list[dict]) -> list[dict]:
    redelivered_rows = [
        row for row in rows if row["snapshot_date"] >= "2024-03" and rng.random() < 0.4
    ]
    base_time = datetime(2025, 3, 1, tzinfo=timezone.utc)
    return [
        {
            "delivery_id": delivery_id,
            "received_at": base_time + timedelta(hours=rng.randrange(-2, 3) * 11),
            **_inject_dirty_values(rng, feed, row, 0.15),
        }
        for delivery_id, row in enumerate(
            rng.choices(redelivered_rows, k=2 * len(redelivered_rows))
        )
    ]


def _generate_branch_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    if not rows:
        return []
    columns = list(FINANCIALS.declared)
    headers = {
        "plain.csv": columns,
        "shuffled.csv": [name.upper() for name in rng.sample(columns, len(columns))],
        "extra.csv": ['Branch, "Code"', *columns],
        "lacking.csv": columns[1:],
        "repeating.csv": [*columns, "Annual_Income"],
    }

    def format_csv_line(fields: list[str | None]) -> str:
        texts = [(field or "").replace("\r\n", " ") for field in fields]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
            for text in texts
        )

    lines_by_file = {}
    for name, header in headers.items():
        dirty_rows = [
            _inject_dirty_values(rng, FINANCIALS, row, 0.02)
            for row in rng.sample(rows, 12)
        ]
        lines = [
            format_csv_line([row.get(column.lower(), "0042") for column in header])
            for row in dirty_rows
        ]
        lines_by_file[name] = [
            format_csv_line(header),
            *lines,
            lines[0],
            "",
            " ",
            "a,b",
            lines[1] + ",x",
            '"' + lines[2],
            'x"y' + lines[3],
        ]
    lines_by_file["bad header.csv"] = ['customer_id,"annual_income', "C1,5"]
    lines_by_file["header only.csv"] = [format_csv_line(columns)]
    numbered_lines = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    numbered_lines.append(("no header.csv", 2, "C1,5"))
    return [
        dict(zip(("line_id", "file_name", "line_no", "line_text"), (line_id, *entry)))
        for line_id, entry in enumerate(numbered_lines)
    ]
