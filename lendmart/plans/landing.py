"""CSV ingestion: a single scan of a feed's files populates bronze, the quarantine and the file date index."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted
from lendmart.months import MonthRange, Months, is_in_range
from lendmart.operators.conform import MissingColumnsError, conform_to_schema
from lendmart.plans.erasures import ErasureRegistry
from lendmart.runtime import (
    create_local_dataframe,
    materialize,
    temporary_intermediates,
)
from lendmart.schemas import SNAPSHOT_DATE
from lendmart.sources.csv_files import (
    FILE_NAME_SQL,
    CsvFiles,
    CsvReader,
    drop_header_rows,
)
from lendmart.sources.raw_files import (
    FileIndex,
    RawFile,
    build_scan_stats_agg,
    with_scan_stats,
)
from lendmart.sources.snapshots import CsvLineTable, RowCounts, SnapshotTable

log = logging.getLogger(__name__)

OFF_CALENDAR, LANDED = "off_calendar", "landed"

# Columns captured for each quarantined record.
QUARANTINE_COLUMNS = {
    "_path": "string",
    "_file": "string",
    "_line": "string",
    "_is_header": "boolean",
    "_fault": "string",
}
QUARANTINE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in QUARANTINE_COLUMNS.items()
)


@dataclass(frozen=True)
class Quarantine:
    """Stores the `file_name`, `outcome` and `raw_line` of lines rejected by each `load`, excluding erased customers."""

    table: SnapshotTable
    erasures: ErasureRegistry

    def replace(
        self, load_name: str, records: DataFrame | None, even_if_empty: bool = False
    ) -> None:
        """Overwrite the load's quarantined records. A new load with none writes nothing unless `even_if_empty` is set."""
        if records is None:
            if not even_if_empty and self.table.absent([load_name]):
                return
            records = create_local_dataframe(self.table.spark, [], QUARANTINE_SCHEMA)
        lines = drop_header_rows(records).selectExpr(
            "_file AS file_name",
            f"coalesce(_fault, '{OFF_CALENDAR}') AS outcome",
            "_line AS raw_line",
        )
        if count := self.table.replace(
            self.erasures.skip_lines(lines).withColumn("load", F.lit(load_name)),
            [load_name],
        )[load_name]:
            log.warning("%s: %d lines set aside", self.table.folder(load_name), count)

    def sift(self, reader: CsvReader, months: MonthRange, load_name: str) -> DataFrame:
        """Parse the files into scratch storage, quarantine malformed lines and return the valid rows in `months`."""
        records = conform_to_schema(reader.records(), {SNAPSHOT_DATE: "date"})
        observation = Observation()
        records = self.erasures.skip(
            records.filter(
                F.col("_fault").isNotNull() | is_in_range(SNAPSHOT_DATE, months)
            )
        )
        quarantine_expr = f"IF(_fault IS NULL, NULL, struct({', '.join(QUARANTINE_COLUMNS)})) AS _aside"
        parsed = records.selectExpr(*map(quoted, reader.columns), quarantine_expr)
        parsed = materialize(
            parsed.observe(observation, F.count("_aside").alias("faults")), "parsed"
        )
        self.replace(
            load_name,
            (
                parsed.filter("_aside IS NOT NULL").select("_aside.*")
                if observation.get["faults"]
                else None
            ),
        )
        return parsed.filter("_aside IS NULL").drop("_aside")


@dataclass(frozen=True)
class BronzeLoader:
    """Loads the CSV files of a feed with the `declared` columns into bronze."""

    declared: Sequence[str]
    bronze: SnapshotTable
    quarantine: Quarantine
    index: FileIndex

    def land(self, source: CsvFiles, months: Months, traced: bool = False) -> RowCounts:
        """Overwrite the given months in bronze, and the quarantine of any earlier load of the same range.

        Files known to have no rows for these months are skipped. If every file is rejected, an error is
        raised and nothing is written. A `traced` load instead accounts for every line of every file:
        loaded rows keep their `file_name`, and lines with out-of-range dates are also quarantined.
        """
        if not months:
            return {}
        spark = self.bronze.spark
        load_name = make_load_name(months)
        reader = CsvReader(
            spark, self.index.files_at(source.path), self.declared, source.multiline
        )
        if (
            not traced
            and any(file.header for file in reader.files)
            and not any(map(reader.accepts, reader.files))
        ):
            column_list = ", ".join(self.declared)
            raise MissingColumnsError(
                f"no file at {source.path} has each of these columns once: {column_list}"
            )
        files_to_scan = [
            file for file in reader.files if traced or file.is_needed(months, load_name)
        ]
        log.info(
            "%s: reading %d of %d files",
            source.path,
            len(files_to_scan),
            len(reader.files),
        )

        def write_quarantine(json_df: DataFrame | None) -> None:
            parsed_fields = F.inline(
                F.array(F.from_json("_aside", QUARANTINE_SCHEMA, {"mode": "FAILFAST"}))
            )
            self.quarantine.replace(
                load_name,
                None if json_df is None else json_df.select(parsed_fields),
                even_if_empty=traced,
            )

        with temporary_intermediates(spark):
            observation = Observation()
            if not traced and self._can_copy(reader, files_to_scan):
                table, df = CsvLineTable(spark, self.bronze.path), _read_raw_lines(
                    reader, files_to_scan, months, observation
                )
            else:
                table, df = self.bronze, self.quarantine.erasures.skip(
                    _read_parsed_records(
                        reader, files_to_scan, months, observation, traced
                    )
                )
            counts = table.replace_diverting(df, months, "_aside", write_quarantine)

        # Spark discards observed metrics when it prunes a plan that turns out to be empty.
        files_with_stats = (
            with_scan_stats(files_to_scan, observation.get["sightings"], load_name)
            if any(counts.values())
            else []
        )
        files_by_uri = {file.uri: file for file in (*reader.files, *files_with_stats)}
        # Don't index rejected files: their first line may contain personal data rather than a header.
        self.index.record(
            [file for file in files_by_uri.values() if reader.accepts(file)]
        )
        return counts

    def _can_copy(self, reader: CsvReader, files: Sequence[RawFile]) -> bool:
        """Return True if lines minus their trailing date field match the bronze format and need no erasure filtering."""
        matches_bronze_layout = len(reader.columns) > 2 and reader.columns == (
            *self.declared[:-1],
            SNAPSHOT_DATE,
        )
        return (
            matches_bronze_layout
            and reader.is_uniform(files)
            and not self.quarantine.erasures.exist()
        )


def _read_parsed_records(
    reader: CsvReader,
    files: Sequence[RawFile],
    months: Months,
    observation: Observation,
    traced: bool,
) -> DataFrame:
    """Read records as parsed columns, with those to quarantine serialized as JSON in `_aside`."""
    classified = _classify_records(reader.records(files), months, observation, traced)
    quarantine_expr = (
        f"IF(_lands, NULL, to_json(struct({', '.join(QUARANTINE_COLUMNS)}))) AS _aside"
    )
    return classified.selectExpr(
        *map(quoted, reader.columns), *["_file AS file_name"][:traced], quarantine_expr
    )


def _read_raw_lines(
    reader: CsvReader,
    files: Sequence[RawFile],
    months: Months,
    observation: Observation,
) -> DataFrame:
    """Read records as raw lines for a `CsvLineTable`, with those to quarantine serialized as JSON in `_aside`."""
    line_prefix_expr = f"string(substring(binary(_line), 1, _front_bytes)) AS {quoted(','.join(reader.columns[:-1]))}"
    quarantine_fields = f"_path, {FILE_NAME_SQL} AS _file, _line, _line = {literal(files[0].header)} AS _is_header, _fault"
    quarantine_expr = (
        f"IF(_lands, NULL, to_json(struct({quarantine_fields}))) AS _aside"
    )
    return _classify_records(reader.lines(files), months, observation).selectExpr(
        line_prefix_expr, SNAPSHOT_DATE, quarantine_expr
    )


def _classify_records(
    records: DataFrame, months: Months, observation: Observation, traced: bool = False
) -> DataFrame:
    """Return the records to load (`_lands` is true) or quarantine. `observation` collects dates before filtering."""
    records = conform_to_schema(records, {SNAPSHOT_DATE: "date"})
    records = records.observe(
        observation, build_scan_stats_agg("_path", SNAPSHOT_DATE, "_fault IS NOT NULL")
    )
    should_load = F.col("_fault").isNull() & is_in_range(
        SNAPSHOT_DATE, months
    ).eqNullSafe(True)
    return records.filter(
        should_load | F.col("_fault").isNotNull() | F.lit(traced)
    ).withColumn("_lands", should_load)


def make_load_name(months: Months) -> str:
    """Name a load after its month range, so that a rerun overwrites its earlier quarantined records."""
    return f"{min(months)}_to_{max(months)}"
