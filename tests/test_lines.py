"""Tests for line-based loading and counting of feeds in the declared layout. Data is synthetic, some deliberately malformed."""

from __future__ import annotations

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendmart.months import generate_month_starts
from lendmart.plans.datamart import Datamart
from lendmart.plans.inventory import inventory
from lendmart.plans.landing import BronzeLoader
from lendmart.schemas import ATTRIBUTES, LEDGER
from lendmart.sources.csv_files import CsvReader
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = MONTHS = generate_month_starts("2024-01-01", "2024-03-01")
HEADER = ",".join(ATTRIBUTES.declared)
FIELDS = [
    "",
    '""',
    '""""',
    '"""a"',
    "a",
    " a ",
    '" a,"',
    "#a",
    "\\",
    '"\\"',
    "\0",
    "﻿",
    "é😀",
    "\t",
    'a"',
    '"a',
]
DATES = [
    "2024-01-01",
    '"2024-02-01"',
    " 2024-1 ",
    '"2024-02-01 a,""b"""',
    "2024-01-02",
    "",
    '""',
    '"2024-01-01',
    "a,b",
]


@pytest.fixture
def odd_feed(tmp_path):
    lines = [
        f"{a},{b},3,{b},{a},{snapshot_date}".encode()
        for a, b, snapshot_date in itertools.product(FIELDS, FIELDS, DATES)
    ]
    lines += [
        b"",
        b"2024-01-01",
        b",",
        b'"',
        HEADER.encode(),
        b"\xff,\xe2\x82,,\xf0,\xc3,2024-01-01",
    ]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a+b c.csv").write_bytes(b"\n".join([HEADER.encode(), *lines[::2]]))
    (feed_dir / "d.csv").write_bytes(
        b"\r\n".join([f"﻿{HEADER}".encode(), *lines[1::2], b""])
    )
    return str(feed_dir)


def build_bronze_inventory(mart):
    return inventory(
        mart.spark,
        {("bronze", ATTRIBUTES.name): mart.bronze(ATTRIBUTES).read(MONTHS)},
        MONTHS,
    )


@pytest.mark.parametrize("bulk_bytes", [1, 1 << 30], ids=["gzip", "plain"])
def test_raw_line_copy_matches_parsed_load_in_bronze_and_quarantine(
    spark, odd_feed, tmp_path, monkeypatch, bulk_bytes
):
    monkeypatch.setattr("lendmart.sources.snapshots.BULK_BYTES", bulk_bytes)
    copied_mart, parsed_mart = (
        Datamart(spark, str(tmp_path / name)) for name in ("copied", "split")
    )
    with monkeypatch.context() as patched:
        patched.delattr(CsvReader, "records")
        row_counts = copied_mart.land(ATTRIBUTES, odd_feed, MONTHS)
    monkeypatch.setattr(BronzeLoader, "_can_copy", lambda *_: False)
    assert (
        row_counts
        == parsed_mart.land(ATTRIBUTES, odd_feed, MONTHS)
        == {JANUARY: 393, FEBRUARY: 392, MARCH: 0}
    )
    assert_same_rows(
        copied_mart.bronze(ATTRIBUTES).read(MONTHS),
        parsed_mart.bronze(ATTRIBUTES).read(MONTHS),
    )
    assert_same_rows(
        copied_mart.quarantine(ATTRIBUTES).read(),
        parsed_mart.quarantine(ATTRIBUTES).read(),
    )
    for mart in (copied_mart, parsed_mart):
        inventory_df = mart.inventory(MONTHS, ["bronze"], [ATTRIBUTES])
        assert "Scan csv" not in get_physical_plan(inventory_df)
        assert_same_rows(inventory_df, build_bronze_inventory(parsed_mart))


@pytest.mark.parametrize("name", ["two\nlines", "a,b,c,d\n,,,,\ne", "a\rb", "name"])
def test_inventory_counts_multiline_and_header_like_records(spark, tmp_path, name):
    mart = Datamart(spark, str(tmp_path))
    header_like_row = {column: column for column in ATTRIBUTES.declared}
    rows = [
        {**header_like_row, "name": name, "snapshot_date": JANUARY},
        {"age": 3, "snapshot_date": JANUARY},
    ]
    mart.land(ATTRIBUTES, make_raw_df(spark, ATTRIBUTES, rows), MONTHS)
    inventory_df = mart.inventory(MONTHS, ["bronze"], [ATTRIBUTES])
    assert collect_sorted_tuples(inventory_df, "row_count", "null_cells") == [
        (0, 0),
        (0, 0),
        (2, 4),
    ]


def test_inventory_fails_on_bronze_file_with_mismatched_header(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path))
    mart.land(
        ATTRIBUTES,
        make_raw_df(spark, ATTRIBUTES, [{"age": 3, "snapshot_date": JANUARY}]),
        MONTHS,
    )
    Path(mart.bronze(ATTRIBUTES).folder(JANUARY), "foreign.csv").write_text(
        "a,b,c,d,e\n1,2,3,4,5\n"
    )
    with pytest.raises(Exception, match="foreign.csv"):
        mart.inventory(MONTHS, ["bronze"], [ATTRIBUTES]).collect()


def test_ids_and_amounts_are_stored_without_dictionary_encoding(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path))
    row = {
        "loan_id": "L",
        "customer_id": "C",
        "balance": 1.5,
        "tenure": 12,
        "snapshot_date": JANUARY,
    }
    mart.land(LEDGER, make_raw_df(spark, LEDGER, [row] * 100), [JANUARY])
    mart.refine(LEDGER, [JANUARY])
    (path,) = mart.silver(LEDGER).files([JANUARY])
    columns = (
        pq.read_metadata(f"{mart.silver(LEDGER).path}/{path}")
        .row_group(0)
        .to_dict()["columns"]
    )
    dictionary_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_encoded & set(row) == {"tenure"}
