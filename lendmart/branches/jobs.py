"""Jobs that process the branch offices' financials exports from an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.branches import exports
from lendmart.months import CALENDAR, Months
from lendmart.runtime import make_scratch_path
from lendmart.schemas import FINANCIALS
from lendmart.sources.archive import Archive


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line into the financials columns as strings, flagging malformed lines."""
    return exports.parse_lines(
        Archive(spark, data_dir).branch_lines(), tuple(FINANCIALS.declared)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema mismatches between files."""
    return exports.infer_column_types(Archive(spark, data_dir).branch_lines())


def csv_files_to_silver(
    spark: SparkSession,
    data_dir: str,
    months: Months = CALENDAR,
    folder: str | None = None,
) -> DataFrame:
    """Load valid files as silver financials, stored in `folder` with the rejected files and malformed lines."""
    result = exports.load_exports(
        Archive(spark, data_dir).branch_lines(), FINANCIALS, months
    )
    return result.store(folder or make_scratch_path(spark, "branch-financials"), months)
