"""Parse a feed's CSV files, each according to its own header.

The input is a table of lines: `line_id`, `file_name`, `line_no` (1-based), and `line_text`.
Lines are joined to their header, so a file of any size can be processed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.casts import NAN_PATTERN, FLOAT_PATTERN
from lendmart.functions.csv_text import split_csv_line
from lendmart.functions.sqltext import literal, quoted
from lendmart.months import Months
from lendmart.operators.conform import select_snapshots
from lendmart.operators.joins import lookup_join
from lendmart.plans import silver
from lendmart.runtime import materialize, run_in_parallel
from lendmart.schemas import Feed
from lendmart.sources.published import publish
from lendmart.sources.snapshots import SnapshotTable


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` as an array of names, or null if its first line is empty or has invalid quoting."""
    return (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(F.expr("nullif(min_by(line_text, line_id), '') AS line_text"))
        .select("file_name", split_csv_line("line_text").alias("header"))
    )


def validate_headers(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Match each header to the declared columns, ignoring case and order.

    `positions` holds each declared column's 0-based index, or -1 if it is `missing`. For `repeated`
    columns, the first occurrence is used. `width` is the expected number of fields per line.
    """
    declared_sql = f"array({', '.join(literal(name.lower()) for name in columns)})"
    return headers.selectExpr(
        "file_name", "transform(header, name -> lower(name)) AS names"
    ).selectExpr(
        "file_name",
        "array_size(names) AS width",
        f"IF(names IS NULL, NULL, transform({declared_sql}, name -> int(array_position(names, name)) - 1)) AS positions",
        f"coalesce(array_except({declared_sql}, names), {declared_sql}) AS missing",
        f"filter({declared_sql}, name -> array_size(filter(names, other -> other = name)) > 1) AS repeated",
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line into `file_name`, the given columns as strings, and a `malformed` flag.

    A line with the wrong field count is flagged as malformed but retains its parsed values. A line
    with a stray quote, or without a parseable header, is flagged as malformed with all values null.
    """
    layouts = materialize(validate_headers(parse_headers(lines), columns), "headers")
    return _with_parsed_fields(
        lines, layouts.select("file_name", "width", "positions")
    ).selectExpr("file_name", *_column_select_exprs(columns), "malformed")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for every column of every file.

    Candidate types are int, bigint, double, date and string. Values are not trimmed, malformed lines
    are ignored, and a column with no values defaults to string.
    """
    headers = materialize(parse_headers(lines).filter("header IS NOT NULL"), "headers")
    integer_regex, float_regex, date_regex = (
        literal(rf"\A(?:{pattern})\z")
        for pattern in (
            r"[+-]?\d++",
            f"{FLOAT_PATTERN}|{NAN_PATTERN}",
            r"(?!0000)\d{4}-\d\d-\d\d",
        )
    )
    # Numeric types widen from int to bigint to double, but dates are incompatible with all of them.
    type_rank_sql = f"""CASE WHEN value RLIKE {integer_regex}
                    THEN CASE WHEN try_cast(value AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN 0
                              WHEN try_cast(value AS BIGINT) IS NOT NULL THEN 1 ELSE 2 END
                    WHEN value RLIKE {float_regex} THEN 2
                    WHEN value RLIKE {date_regex} AND try_cast(value AS DATE) IS NOT NULL THEN 3
                    ELSE 4 END"""
    column_stats = (
        _with_parsed_fields(
            lines, headers.selectExpr("file_name", "array_size(header) AS width")
        )
        .filter("NOT malformed")
        .selectExpr("file_name", "posexplode(fields) AS (position, value)")
        .filter("value <> ''")
        .selectExpr("file_name", "position", f"{type_rank_sql} AS kind")
        .groupBy("file_name", "position")
        .agg(
            F.expr("min(kind) AS narrowest"),
            F.expr("max(kind) AS widest"),
            F.expr("count(*) AS value_count"),
        )
    )
    return (
        headers.selectExpr("file_name", "posexplode(header) AS (position, column_name)")
        .join(column_stats, ["file_name", "position"], "left")
        .selectExpr(
            "file_name",
            "position + 1 AS column_position",
            "column_name",
            """CASE WHEN widest <= 2 THEN array('int', 'bigint', 'double')[widest]
                    WHEN widest = 3 AND narrowest = 3 THEN 'date' ELSE 'string' END AS inferred_type""",
            "coalesce(value_count, 0) AS value_count",
        )
    )


@dataclass(frozen=True)
class ExportLoadResult:
    """The result of loading exports: cleaned rows, rejected files and malformed lines."""

    rows: DataFrame
    rejected_files: DataFrame
    malformed_lines: DataFrame

    def store(self, folder: str, months: Months) -> DataFrame:
        """Write all three tables under `folder`, overwriting any previous load, and read the rows back."""
        spark = self.rows.sparkSession
        table = SnapshotTable(spark, f"{folder}/silver", self.rows.columns)
        run_in_parallel(
            spark,
            lambda: table.replace(self.rows, months),
            lambda: publish(self.rejected_files, f"{folder}/rejected_files"),
            lambda: publish(
                self.malformed_lines.hint("rebalance"), f"{folder}/malformed_lines"
            ),
        )
        return table.read(months)


def load_exports(lines: DataFrame, feed: Feed, months: Months) -> ExportLoadResult:
    """Clean the well-formed lines of files whose header contains each declared column exactly once.

    All other files are rejected entirely. A row's date comes from its data, never from the file name.
    """
    columns = tuple(feed.declared)
    headers = (
        lines.select("file_name")
        .distinct()
        .join(parse_headers(lines), "file_name", "left")
    )
    is_valid_header = "array_size(missing) + array_size(repeated) = 0"
    layouts = materialize(validate_headers(headers, columns), "headers")
    parsed = _with_parsed_fields(
        lines, layouts.filter(is_valid_header).select("file_name", "width", "positions")
    )
    parsed = parsed.filter("width IS NOT NULL")
    raw = parsed.filter("NOT malformed").selectExpr(
        "file_name", *_column_select_exprs(columns)
    )
    return ExportLoadResult(
        rows=silver.clean_feed(feed, select_snapshots(raw, months)),
        rejected_files=layouts.filter(f"NOT {is_valid_header}").select(
            "file_name", "missing", "repeated"
        ),
        malformed_lines=parsed.filter("malformed").select(
            "file_name", "line_no", "line_text"
        ),
    )


def _with_parsed_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data lines to their file's layout and add the `fields` and `malformed` columns."""
    return (
        lookup_join(
            lines.filter("line_no <> 1 AND line_text <> ''"), layouts, ["file_name"]
        )
        # Wrap the split in explode() so Spark does not re-evaluate it in every filter that references it.
        .withColumn(
            "fields", F.explode(F.array(split_csv_line("line_text")))
        ).withColumn("malformed", F.expr("coalesce(array_size(fields) <> width, true)"))
    )


def _column_select_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"nullif(get(fields, positions[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
