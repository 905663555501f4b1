"""Monthly statistics for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted, total
from lendmart.months import Months, build_month_calendar
from lendmart.runtime import create_local_dataframe
from lendmart.schemas import LABEL_COLUMNS, MERGE_COLUMNS, SNAPSHOT_DATE
from lendmart.sources.snapshots import SnapshotTable

SCHEMA = "layer string, table_name string, snapshot_date date, row_count bigint, null_cells bigint, defaults bigint"


def inventory(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame], months: Months
) -> DataFrame:
    """Count rows, null cells and loan defaults per table and month, reporting zeros for empty months.

    `tables` is keyed by (layer, table name) and must already be filtered to `months`. `defaults` is
    null for tables without labels.
    """
    return build_inventory_from_stats(
        spark,
        {table_key: compute_monthly_stats(df) for table_key, df in tables.items()},
        months,
    )


def compute_monthly_stats(df: DataFrame) -> DataFrame:
    """Compute `row_count`, `null_cells` and, for label tables, `defaults` for each non-empty month."""
    null_count_sql = total(
        f"CAST({quoted(column)} IS NULL AS INT)" for column in df.columns
    )
    label_aggs = (
        [F.sum("label").alias("defaults")]
        if set(LABEL_COLUMNS) <= set(df.columns)
        else []
    )
    count_aggs = F.expr("count(*) AS row_count"), F.expr(
        f"sum({null_count_sql}) AS null_cells"
    )
    return df.groupBy(SNAPSHOT_DATE).agg(*count_aggs, *label_aggs)


def compute_stored_stats(table: SnapshotTable, months: Months) -> DataFrame:
    """Compute monthly statistics for a stored table, excluding the delivery metadata in `MERGE_COLUMNS`."""
    df = table.read(months)
    if set(df.columns) == set(table.columns) and (counts := table.line_counts(months)):
        stats_rows = [(month, *month_counts) for month, month_counts in counts.items()]
        return create_local_dataframe(
            table.spark,
            stats_rows,
            f"{SNAPSHOT_DATE} date, row_count bigint, null_cells bigint",
        )
    return compute_monthly_stats(df.drop(*MERGE_COLUMNS))


def build_inventory_from_stats(
    spark: SparkSession,
    table_stats: Mapping[tuple[str, str], DataFrame],
    months: Months,
) -> DataFrame:
    """Build the `inventory` from each table's `compute_monthly_stats` output."""
    if not table_stats:
        return create_local_dataframe(spark, [], SCHEMA)
    calendar = build_month_calendar(spark, months)
    stats_dfs = []
    for (layer, name), stats in table_stats.items():
        key_exprs = (literal(layer), literal(name), SNAPSHOT_DATE)
        has_labels = "defaults" in stats.columns
        stats_dfs.append(
            stats.selectExpr(
                *key_exprs,
                "row_count",
                "null_cells",
                "defaults" if has_labels else "bigint(NULL)",
            )
        )
        stats_dfs.append(
            calendar.selectExpr(
                *key_exprs, "0L", "0L", "0L" if has_labels else "bigint(NULL)"
            )
        )
    measures = ("row_count", "null_cells", "defaults")
    return (
        reduce(DataFrame.union, stats_dfs)
        .toDF("layer", "table_name", SNAPSHOT_DATE, *measures)
        .groupBy("layer", "table_name", SNAPSHOT_DATE)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
