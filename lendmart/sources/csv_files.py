"""Strict reading and lossless writing of CSV files with headers. No line is silently dropped.

Spark's CSV parser detects a single line ending per file and lets an unclosed quote consume the
following lines. Files from external systems are therefore read as text lines and then parsed
strictly. The same bytes produce the same records regardless of file size.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.functions.csv_text import (
    WELL_FORMED_LINE_PATTERN,
    has_field_count,
    extract_last_field,
    split_csv_line,
    split_csv_records,
    unquote_field,
)
from lendmart.functions.sqltext import literal, quoted
from lendmart.operators.conform import MissingColumnsError
from lendmart.runtime import create_local_dataframe
from lendmart.sources.csv_chunks import read_record_aligned_chunks
from lendmart.sources.raw_files import RawFile, read_headers

# Quotes are escaped by doubling, and a backslash is an ordinary character.
DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# For files written with `WRITE_OPTIONS`. A mismatched header fails the read instead of misaligning the columns.
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "lineSep": "\n",
}

# Spark's writer trims whitespace from values by default.
WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# For writing a single column of preformatted lines. The lines contain no CR, so nothing gets quoted or escaped.
VERBATIM_OPTIONS = dict.fromkeys(
    ("sep", "quote", "escape", "charToEscapeQuoteEscaping", "comment"), "\r"
)

REJECTED_FILE = "rejected_file"
MALFORMED = "malformed"

FILE_NAME_SQL = "url_decode(replace(substring_index(_path, '/', -1), '+', '%2B'))"


@dataclass(frozen=True)
class CsvFiles:
    """A feed's UTF-8 CSV file, or directory of files, with headers. LF, CRLF and CR line endings may be mixed.

    `multiline` declares that quoted values may span lines. Large files are split across tasks
    either way, but a multiline feed is first materialized to scratch storage.
    """

    path: str
    multiline: bool = False


@dataclass(frozen=True)
class CsvReader:
    """Reads each file using its own header, ignoring column case and order.

    A file is rejected unless it has every `declared` column exactly once. Other columns pass
    through, and are null for the files that lack them. A record is malformed if it has a stray or
    unclosed quote, or if its field count differs from the header's.
    """

    spark: SparkSession
    files: Sequence[RawFile]
    declared: Sequence[str]
    multiline: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, source: CsvFiles, declared_columns: Sequence[str] = ()
    ) -> CsvReader:
        return cls(
            spark,
            read_headers(spark, [source.path]),
            declared_columns,
            source.multiline,
        )

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """The declared columns, followed by any extra columns in the accepted files."""
        canonical_names = {name.lower(): name for name in self.declared}
        for names in self._accepted.values():
            canonical_names |= {
                name.lower(): name
                for name in names
                if name and name.lower() not in canonical_names
            }
        return tuple(canonical_names.values())

    def accepts(self, file: RawFile) -> bool:
        return file.header in self._accepted

    def records(self, selected_files: Sequence[RawFile] | None = None) -> DataFrame:
        """Return the non-empty records of the selected files (all by default), including header rows.

        The result has `columns` as strings, with empty values as null, plus `_path`, `_file`, `_line`,
        `_is_header` and `_fault`. `_fault` is null, `REJECTED_FILE` or `MALFORMED`.
        """
        files = self.files if selected_files is None else selected_files
        error_sql = f"CASE WHEN NOT _accepted THEN '{REJECTED_FILE}' WHEN _is_malformed THEN '{MALFORMED}' END"
        column_exprs = (
            f"nullif(get(_fields, _places[{i}]), '') AS {quoted(name)}"
            for i, name in enumerate(self.columns)
        )
        return split_records(
            self._with_layouts(self._texts(files), files), self.multiline
        ).selectExpr(
            *column_exprs,
            "_path",
            f"{FILE_NAME_SQL} AS _file",
            "_line",
            "_line = _header AS _is_header",
            f"{error_sql} AS _fault",
        )

    def is_uniform(self, files: Sequence[RawFile]) -> bool:
        """Check whether the files share a header of exactly `columns`, in order, and have one record per line."""
        headers = {file.header for file in files}
        header_columns = [
            [name.lower() for name in self._accepted.get(header, ())]
            for header in headers
        ]
        return not self.multiline and header_columns == [
            [name.lower() for name in self.columns]
        ]

    def lines(self, files: Sequence[RawFile]) -> DataFrame:
        """Return the lines of uniform files, validated but not split into fields. Much cheaper than `records`.

        The result has `_path`, `_line`, `_fault` and only the last of `columns`. For a valid line,
        `_front_bytes` is the byte length of the preceding fields.
        """
        lines_df = (
            self._texts(files)
            .filter("value <> ''")
            .withColumn("_last", extract_last_field("value"))
        )
        return lines_df.select(
            "_path",
            F.col("value").alias("_line"),
            F.when(~has_field_count("value", len(self.columns)), MALFORMED).alias(
                "_fault"
            ),
            unquote_field("_last").alias(self.columns[-1]),
            F.expr("octet_length(value) - octet_length(_last) - 1 AS _front_bytes"),
        )

    @cached_property
    def _names(self) -> dict[str, list[str]]:
        return {
            header: _parse_header(header)
            for header in dict.fromkeys(file.header for file in self.files)
        }

    @cached_property
    def _accepted(self) -> dict[str, list[str]]:
        return {
            header: names
            for header, names in self._names.items()
            if _has_declared_columns_once(names, self.declared)
        }

    def _width(self, header: str) -> int:
        return max(len(self._names.get(header, ())), 1)

    def _texts(self, files: Sequence[RawFile]) -> DataFrame:
        """Read lines, or record-aligned chunks, into `value`. Spark's reader strips a file's byte order mark."""
        if not files:
            return self.spark.range(0).selectExpr(
                "string(id) AS value", "string(id) AS _path"
            )
        if not self.multiline:
            lines_df = self.spark.read.text([file.path for file in files])
            return lines_df.selectExpr("value", "_metadata.file_path AS _path")
        paths_by_field_count = defaultdict(list)
        for file in files:
            paths_by_field_count[self._width(file.header)].append(file.path)
        return reduce(
            DataFrame.union,
            (
                read_record_aligned_chunks(self.spark, paths, n)
                for n, paths in paths_by_field_count.items()
            ),
        )

    def _with_layouts(self, text_df: DataFrame, files: Sequence[RawFile]) -> DataFrame:
        """Add each file's `_header`, `_accepted` flag, field count (`_width`) and column positions (`_places`)."""

        def get_layout(header: str) -> tuple[str, bool, int, list[int]]:
            position_by_name = {
                name.lower(): position
                for position, name in reversed(
                    list(enumerate(self._names.get(header, ())))
                )
            }
            positions = [
                position_by_name.get(name.lower(), -1) for name in self.columns
            ]
            return header, header in self._accepted, self._width(header), positions

        header_counts = Counter(file.header for file in files)
        default_header = max(header_counts, key=header_counts.get, default="")
        *default_scalars, default_positions = get_layout(default_header)
        layout_columns = ("_header", "_accepted", "_width", "_places")
        layout_exprs = dict(
            zip(
                layout_columns,
                [
                    *map(literal, default_scalars),
                    f"array({', '.join(map(str, default_positions))})",
                ],
            )
        )
        if len(header_counts) > 1:
            # Only files with a non-default header need a lookup. Spark knows this table's size and picks the join strategy.
            layouts = {header: get_layout(header) for header in header_counts}
            lookup_rows = [
                (file.uri, *layouts[file.header])
                for file in files
                if file.header != default_header
            ]
            schema = "_path string, _header string, _accepted boolean, _width int, _places array<int>"
            text_df = text_df.join(
                create_local_dataframe(self.spark, lookup_rows, schema), "_path", "left"
            )
            layout_exprs = {
                name: f"coalesce({name}, {expr})" for name, expr in layout_exprs.items()
            }
        return text_df.withColumns(
            {name: F.expr(expr) for name, expr in layout_exprs.items()}
        )


def drop_header_rows(records_df: DataFrame) -> DataFrame:
    """Drop each file's header row, keeping later lines that repeat it. The input is scanned twice."""
    row_number = F.row_number().over(Window.partitionBy("_path").orderBy("_line"))
    repeated_headers_df = (
        records_df.filter("_is_header")
        .withColumn("_copy", row_number)
        .filter("_copy > 1")
        .drop("_copy")
    )
    return records_df.filter("NOT _is_header").union(repeated_headers_df)


def split_records(text_df: DataFrame, multiline: bool) -> DataFrame:
    """Parse the lines or chunks in `value` into one row per record, with `_line`, `_fields` and `_is_malformed`.

    The `_width` column must hold the expected field count. Streaming DataFrames are supported.
    """
    line = (
        F.explode(split_csv_records(F.col("value"), F.col("_width")))
        if multiline
        else F.col("value")
    )
    return (
        text_df.withColumn("_line", line)
        .filter("_line <> ''")
        # Wrap the split in a generator so that Spark does not re-evaluate it in each filter that uses it.
        .withColumn("_fields", F.explode(F.array(split_csv_line("_line"))))
        .withColumn(
            "_is_malformed", F.expr("coalesce(array_size(_fields) <> _width, true)")
        )
    )


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multiline: bool = False
) -> DataFrame:
    """Read CSV files with headers, as string columns by default. A malformed record fails the job that reads it.

    Lines that repeat the header are skipped. Type inference costs an extra pass over the data and
    drops leading zeros, so the datamart never uses it.
    """
    reader = CsvReader.at(spark, CsvFiles(path, multiline))
    validity_check = F.expr(
        "_fault IS NULL OR raise_error(concat('malformed record in ', _file)) IS NULL"
    )
    if rejected_uris := [file.uri for file in reader.files if not reader.accepts(file)]:
        raise MissingColumnsError(f"{rejected_uris[0]} has no readable header")
    df = (
        reader.records()
        .filter(validity_check)
        .filter("NOT _is_header")
        .select(*map(quoted, reader.columns))
    )
    if not infer_types:
        return df
    inferred_dtypes = (
        spark.read.options(**DIALECT)
        .csv(path, inferSchema=True, multiLine=multiline)
        .dtypes
    )
    casts = {
        name: F.col(quoted(name)).try_cast(dtype)
        for name, dtype in inferred_dtypes
        if name in df.columns
    }
    return df.withColumns(casts)


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 0, compression: str | None = None
) -> CsvFiles:
    """Write a new directory of CSV files with headers that round-trip exactly. `rows_per_file=0` means no limit.

    The result records whether any value spans lines. `compression` is a Spark codec name. A
    compressed file is read by a single task, so set `rows_per_file` when compressing.
    """
    newline_checks = (
        F.col(quoted(name)).cast("string").contains(char)
        for name in df.columns
        for char in "\r\n"
    )
    observation = Observation()
    observed_df = df.observe(
        observation, F.count_if(reduce(or_, newline_checks)).alias("multiline")
    )
    observed_df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, compression=compression
    )
    return CsvFiles(path, observation.get["multiline"] > 0)


def _parse_header(line: str) -> list[str]:
    return (
        next(csv.reader([line]))
        if line and re.fullmatch(WELL_FORMED_LINE_PATTERN.removesuffix(r"\z"), line)
        else []
    )


def _has_declared_columns_once(
    header: Sequence[str], declared_columns: Sequence[str]
) -> bool:
    name_counts = Counter(name.lower() for name in header)
    return bool(header) and all(
        name_counts[name.lower()] == 1 for name in declared_columns
    )
