"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendmart.runtime import create_local_dataframe
from lendmart.schemas import DELIVERY_COLUMNS, Feed


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the size of each shuffle file written in the block."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[str, int]:
        paths = (
            path
            for local_dir in block_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {
            path.name: spark._jvm.java.io.File(str(path)).length() for path in paths
        }

    existing_files = get_shuffle_file_sizes()
    sizes = []
    yield sizes
    sizes += [
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in existing_files
    ]


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under the directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_raw_df(
    spark: SparkSession,
    feed: Feed,
    rows: Iterable[Mapping[str, object]],
    late: bool = False,
) -> DataFrame:
    """Build a raw DataFrame with all feed columns as strings. Columns missing from a row are null."""
    columns = {
        **(DELIVERY_COLUMNS if late else {}),
        **dict.fromkeys(feed.declared, "string"),
    }
    values = [
        [
            (
                str(row[name])
                if dtype == "string" and row.get(name) is not None
                else row.get(name)
            )
            for name, dtype in columns.items()
        ]
        for row in rows
    ]
    return create_local_dataframe(
        spark, values, ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )


def late_rows(
    spark: SparkSession,
    feed: Feed,
    rows: Iterable[Mapping[str, object]],
    first_id: int = 1,
) -> DataFrame:
    """Build late-arriving rows with `make_raw_df`, defaulting to a fixed `received_at` and sequential delivery IDs."""
    deliveries = (
        {"received_at": datetime(2025, 1, 1), "delivery_id": n, **row}
        for n, row in enumerate(rows, first_id)
    )
    return make_raw_df(spark, feed, deliveries, late=True)


def make_csv_text(header: Iterable[str], rows: Iterable[Mapping[str, object]]) -> str:
    """Return CSV text with a header row. Values must not need quoting; columns missing from a row are empty."""
    lines = [header, *([str(row.get(name, "")) for name in header] for row in rows)]
    return "".join(",".join(line) + "\n" for line in lines)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `input_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(input_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by double columns last so that floating-point error can't reorder rows that have a key.
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: actual.schema.field(name).type == pa.float64(),
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatches = {
                name: (a, b)
                for name, a, b in zip(sort_columns, actual_row, expected_row)
                if not _is_close(a, b, actual.schema.field(name).type)
            }
            assert (
                not mismatches
            ), f"{mismatches} in {dict(zip(sort_columns, expected_row))}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (2, 0) if _is_nan(value) else (1, value)
        for value in row
    )


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _is_close(a: object, b: object, dtype: pa.DataType) -> bool:
    if a == b or (_is_nan(a) and _is_nan(b)):
        return True
    return (
        dtype == pa.float64()
        and None not in (a, b)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )
