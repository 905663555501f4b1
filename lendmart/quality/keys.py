"""Checks for duplicate and unmatched silver keys, which cause join fan-out or data loss in the gold stores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal
from lendmart.months import Months, build_month_calendar
from lendmart.operators.dedupe import deduplicate_with_counts
from lendmart.schemas import CUSTOMER_KEY, SNAPSHOT_DATE, Feed

# SQL expressions over each join key's row counts in the three tables, summed per month.
COVERAGE_METRICS = {
    "attribute_rows": "attributes",
    "with_financials": "IF(financials > 0, attributes, 0)",
    "with_clickstream": "IF(clickstream > 0, attributes, 0)",
    "with_both": "IF(financials > 0 AND clickstream > 0, attributes, 0)",
    "store_rows": "attributes * greatest(financials, 1) * greatest(clickstream, 1)",
    "orphan_financials": "IF(attributes = 0, financials, 0)",
    "orphan_clickstream": "IF(attributes = 0, clickstream, 0)",
}


def build_duplicate_key_report(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report non-null duplicate keys. `distinct_rows` is 1 for exact duplicates and higher for conflicting rows."""
    deduplicated_dfs = (
        deduplicate_with_counts(df.filter(f"{feed.key[0]} IS NOT NULL")).selectExpr(
            f"{literal(feed.name)} AS table_name",
            f"{feed.key[0]} AS entity_id",
            SNAPSHOT_DATE,
            "copies",
        )
        for feed, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, deduplicated_dfs)
        .groupBy("table_name", "entity_id", SNAPSHOT_DATE)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def compute_feature_join_coverage(
    attributes_df: DataFrame,
    financials_df: DataFrame,
    clickstream_df: DataFrame,
    months: Months,
) -> DataFrame:
    """Count matched attributes rows, join output rows and dropped orphan rows per month.

    The metrics are derived from row counts per join key, without running the join.
    """
    tables = {
        "attributes": attributes_df,
        "financials": financials_df,
        "clickstream": clickstream_df,
    }
    tagged_dfs = (
        df.selectExpr(*CUSTOMER_KEY, f"{literal(name)} AS source")
        for name, df in tables.items()
    )
    monthly_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        # Null join keys never match, so group each table's null IDs separately.
        .groupBy(*CUSTOMER_KEY, F.expr("IF(customer_id IS NULL, source, NULL)"))
        .agg(
            *(
                F.expr(f"count_if(source = {literal(name)}) AS {name}")
                for name in tables
            )
        )
        .groupBy(SNAPSHOT_DATE)
        .agg(
            *(
                F.expr(f"sum({metric_sql}) AS {name}")
                for name, metric_sql in COVERAGE_METRICS.items()
            )
        )
    )
    return (
        build_month_calendar(attributes_df.sparkSession, months)
        .join(monthly_df, SNAPSHOT_DATE, "left")
        .fillna(0)
    )
