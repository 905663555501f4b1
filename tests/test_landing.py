"""Tests for raw CSV ingestion: arbitrary input splits, single-pass parsing, file skipping and schema drift."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from lendmart.functions.csv_text import RECORD_FIELD_PATTERN
from lendmart.months import generate_month_starts
from lendmart.plans.datamart import Datamart, ingest_files
from lendmart.schemas import ATTRIBUTES
from lendmart.sources import snapshots
from lendmart.sources.csv_chunks import find_cross_chunk_fragments, summarise_chunk
from lendmart.sources.csv_files import CsvFiles, CsvReader
from tests.support import (
    make_csv_text,
    get_file_mtimes,
    late_rows,
    settings,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = MONTHS = generate_month_starts("2024-01-01", "2024-03-01")
COLUMN_NAMES = list(ATTRIBUTES.declared)

# Synthetic fragments that concatenate into valid records, multiline records and records with malformed quoting.
CSV_FRAGMENTS = [
    "a,b\n",
    'a,"b\n',
    'b"\n',
    '",é\r\n',
    '"\n',
    '","\n',
    '""\r',
    "\n",
    ",",
    '"',
    'x,"y\n\nz"\r\n',
    '",\n,"\n',
]


def parse_records_sequentially(text: str) -> list[str]:
    """Split two-column CSV text into records by scanning it sequentially from the start."""
    record_pattern = (
        rf"({RECORD_FIELD_PATTERN},{RECORD_FIELD_PATTERN}|[^\r\n]*+)(?:[\r\n]++|\Z)"
    )
    return [record for record in re.findall(record_pattern, text) if record]


def make_customer_row(
    customer_id: str, snapshot_date: object, **extra_fields: object
) -> dict[str, object]:
    return {
        "customer_id": customer_id,
        "name": f"name of {customer_id}",
        "snapshot_date": snapshot_date,
        **extra_fields,
    }


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@trials(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=5).map(
            lambda parts: "".join(parts) + "\n"
        ),
        max_size=7,
    )
)
def test_chunked_parsing_matches_sequential_parsing(texts):
    chunks = [
        {"chunk": n, "text": text.encode(), **summarise_chunk(text.encode(), 2)}
        for n, text in enumerate(texts)
    ]
    start_offsets = {}
    end_offsets = {}
    cross_chunk_records = {}
    for fragment in find_cross_chunk_fragments(chunks, 2):
        chunk = chunks[fragment["chunk"]]
        if fragment["place"]:
            start_offsets[chunk["chunk"]] = chunk["head_end"]
            cross_chunk_records[fragment["record"]] += chunk["text"][
                : chunk["head_end"]
            ]
        else:
            end_offsets[chunk["chunk"]] = chunk["tail_start"]
            cross_chunk_records[fragment["record"]] = chunk["text"][
                chunk["tail_start"] :
            ]
    segments = [
        *cross_chunk_records.values(),
        *(
            chunk["text"][start_offsets.get(n) : end_offsets.get(n)]
            for n, chunk in enumerate(chunks)
        ),
    ]
    records = [
        record
        for segment in segments
        for record in parse_records_sequentially(segment.decode())
    ]
    assert sorted(records) == sorted(parse_records_sequentially("".join(texts)))


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"),
    [("128m", "10000"), ("1500", "10000"), ("3001", "3")],
)
def test_multiline_file_yields_same_records_at_any_split_size(
    spark, tmp_path, split_bytes, batch_lines
):
    rng = random.Random(1)
    multi_split_record = 'long,"' + "looks,sound\r\n" * 400 + '"'
    random_blocks = ("".join(rng.choices(CSV_FRAGMENTS, k=500)) for _ in range(2))
    text = "id,note\r\n" + f'\nends"any"open"quote"\n{multi_split_record}\n'.join(
        random_blocks
    )
    source = CsvFiles(
        write_file(tmp_path / "feed.csv", f"\ufeff{text}"), multiline=True
    )
    size_conf = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in size_conf.items()}
    ):
        records = [
            line
            for (line,) in collect_sorted_tuples(
                CsvReader.at(spark, source, ["id", "note"]).records(), "_line"
            )
        ]
    assert (
        records == sorted(parse_records_sequentially(text))
        and multi_split_record in records
    )


def test_feed_with_malformed_lines_is_scanned_once(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Deliberately corrupted for the test.
    malformed_lines = ['C1,"un\\closed\0 ', "C2,short"] * 2
    text = make_csv_text(
        COLUMN_NAMES, [make_customer_row(f"C{n}", JANUARY) for n in range(60_000)]
    ) + "\n".join(malformed_lines)
    mart = Datamart(spark, str(tmp_path / "mart"))
    source = write_file(tmp_path / "feed.csv", text)
    bytes_before = get_bytes_read()
    assert mart.land(ATTRIBUTES, source, [JANUARY]) == {JANUARY: 60_000}
    assert len(text) < get_bytes_read() - bytes_before < 1.3 * len(text)
    assert collect_sorted_tuples(mart.quarantine(ATTRIBUTES).read(), "raw_line") == [
        (line,) for line in sorted(malformed_lines)
    ]
    assert not any(
        b"short" in Path(path).read_bytes()
        for path in get_file_mtimes(tmp_path / "mart" / "bronze")
    )


def test_monthly_load_skips_indexed_files_without_its_snapshot_date(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path / "mart"))
    input_dir = tmp_path / "in"
    old_text = (
        make_csv_text(
            COLUMN_NAMES,
            [make_customer_row("A", JANUARY), make_customer_row("B", "2024-02-15")],
        )
        + "short\n"
    )
    write_file(input_dir / "old.csv", old_text)
    write_file(
        input_dir / "mixed.csv",
        make_csv_text(
            COLUMN_NAMES,
            [make_customer_row("C", JANUARY), make_customer_row("D", "2024-2")],
        ),
    )
    mart.land(ATTRIBUTES, str(input_dir), [JANUARY])

    # Edit the file but restore its mtime: the index misses the change, so row B only appears if the file is re-read.
    mtime_ns = (input_dir / "old.csv").stat().st_mtime_ns
    os.utime(
        write_file(input_dir / "old.csv", old_text.replace("02-15", "02-01")),
        ns=(mtime_ns, mtime_ns),
    )
    write_file(
        input_dir / "new.csv",
        make_csv_text(COLUMN_NAMES, [make_customer_row("E", FEBRUARY)]),
    )
    mart.land(ATTRIBUTES, str(input_dir), [FEBRUARY])
    assert collect_sorted_tuples(
        mart.bronze(ATTRIBUTES).read([FEBRUARY]), "customer_id"
    ) == [("D",), ("E",)]
    assert mart.land(ATTRIBUTES, str(input_dir), [MARCH]) == {MARCH: 0}
    assert collect_sorted_tuples(mart.quarantine(ATTRIBUTES).read(), "raw_line") == [
        ("short",)
    ]

    os.utime(input_dir / "old.csv")
    assert mart.land(ATTRIBUTES, str(input_dir), [FEBRUARY]) == {FEBRUARY: 3}


def test_enabling_multiline_loads_previously_unparsed_dates(spark, tmp_path):
    rows = [
        make_customer_row("A", JANUARY),
        make_customer_row("B", FEBRUARY, occupation='"two\nlines"'),
    ]
    mart = Datamart(spark, str(tmp_path / "mart"))
    source = write_file(tmp_path / "feed.csv", make_csv_text(COLUMN_NAMES, rows))
    mart.land(ATTRIBUTES, source, [JANUARY])
    assert mart.land(ATTRIBUTES, CsvFiles(source, multiline=True), [FEBRUARY]) == {
        FEBRUARY: 1
    }


def test_undeclared_columns_with_special_characters_pass_through(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path / "mart"))
    extra_columns = [" padded ", "a.b `c`", "é, ü"]
    header = [f'"{name}"' for name in extra_columns]
    text = make_csv_text(
        [*header, *COLUMN_NAMES],
        [make_customer_row("A", JANUARY) | dict.fromkeys(header, "x")],
    )
    mart.land(ATTRIBUTES, write_file(tmp_path / "feed.csv", text), [JANUARY])
    mart.refine(ATTRIBUTES, [JANUARY])
    assert list(mart.silver(ATTRIBUTES).read().first().asDict().items())[-3:] == [
        (name, "x") for name in extra_columns
    ]


def test_ingest_files_reports_line_outcomes_when_all_files_are_rejected(
    spark, tmp_path
):
    files = CsvFiles(
        write_file(tmp_path / "lacking.csv", "customer_id\nC4\ncustomer_id\n")
    )
    lines_df = ingest_files(
        spark, ATTRIBUTES.name, files, str(tmp_path / "mart"), JANUARY, JANUARY
    )
    assert collect_sorted_tuples(lines_df, "outcome", "raw_line") == [
        ("rejected_file", "C4"),
        ("rejected_file", "customer_id"),
    ]
