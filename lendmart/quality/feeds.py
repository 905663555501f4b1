"""Reports on dropped rows and cast failures when loading raw feeds into bronze and silver."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.casts import lenient_cast
from lendmart.functions.sqltext import literal
from lendmart.months import Months
from lendmart.operators.conform import is_one_of, require_columns, select_snapshots
from lendmart.plans.silver import build_numeric_repairs
from lendmart.runtime import parallel_map, create_local_dataframe
from lendmart.schemas import SNAPSHOT_DATE, Feed
from lendmart.sources.published import publish

DATE_OUTCOMES = ("null_date", "unreadable_date", "out_of_range", "mid_month", "kept")


def with_date_outcome(df: DataFrame, months: Months) -> DataFrame:
    """Add an `outcome` column with the first matching `DATE_OUTCOMES` value; only 'kept' rows reach bronze."""
    parsed_df = df.withColumn("_day", lenient_cast(SNAPSHOT_DATE, "date")).withColumn(
        "_month", F.trunc("_day", "month")
    )
    outcome = (
        F.when(lenient_cast(SNAPSHOT_DATE, "string").isNull(), "null_date")
        .when(F.expr("_day IS NULL"), "unreadable_date")
        .when(~is_one_of("_month", months), "out_of_range")
        .when(F.expr("_day <> _month"), "mid_month")
        .otherwise("kept")
    )
    return parsed_df.withColumn("outcome", outcome).drop("_day", "_month")


def build_dropped_rows_report(
    feed_dfs: Mapping[Feed, DataFrame], months: Months, quarantine_dir: str
) -> DataFrame:
    """Count rows and distinct customers per feed and outcome, and quarantine the dropped rows.

    Dropped rows are written with their outcome to one table per feed under `quarantine_dir`.
    """
    spark = next(iter(feed_dfs.values())).sparkSession
    classified_dfs = {
        feed: with_date_outcome(df, months) for feed, df in feed_dfs.items()
    }

    def write_dropped_rows(feed: Feed) -> None:
        publish(
            classified_dfs[feed].filter("outcome <> 'kept'").hint("rebalance"),
            f"{quarantine_dir}/{feed.name}",
        )

    parallel_map(spark, write_dropped_rows, feed_dfs)
    outcome_dfs = [
        df.selectExpr(literal(feed.name), "outcome", "nullif(customer_id, '')", "1")
        for feed, df in classified_dfs.items()
    ]
    zero_count_rows = [
        (feed.name, outcome, None, 0) for feed in feed_dfs for outcome in DATE_OUTCOMES
    ]
    zero_counts_df = create_local_dataframe(
        spark,
        zero_count_rows,
        "table_name string, outcome string, customer_id string, one int",
    )
    return (
        reduce(DataFrame.union, outcome_dfs, zero_counts_df)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("one").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def build_cast_failure_report(
    feed_dfs: Mapping[Feed, DataFrame], months: Months
) -> DataFrame:
    """Count values that are `missing`, `repaired` in silver or `lost`, per non-string column and month.

    A lost value is present but fails to cast even after repair, whether silver stores it as null or 0.
    """
    return reduce(
        DataFrame.unionByName,
        (_count_cast_failures(feed, df, months) for feed, df in feed_dfs.items()),
    )


def _count_cast_failures(feed: Feed, df: DataFrame, months: Months) -> DataFrame:
    require_columns(df, feed.declared)
    cast_types = {
        name: dtype
        for name, dtype in feed.declared.items()
        if dtype != "string" and name != SNAPSHOT_DATE
    }
    repairs = build_numeric_repairs(feed)
    cast_df = (
        select_snapshots(df, months)
        .withColumns({f"_repaired_{name}": repair for name, repair in repairs.items()})
        .withColumns(
            {
                **{
                    f"_read_{name}": lenient_cast(name, dtype)
                    for name, dtype in cast_types.items()
                },
                **{
                    f"_reread_{name}": lenient_cast(
                        f"_repaired_{name}", cast_types[name]
                    )
                    for name in repairs
                },
            }
        )
    )

    def build_counts_sql(name: str) -> str:
        present_count = f"count_if(CAST({name} AS STRING) <> '')"
        repaired_count = (
            f"count_if(_read_{name} IS NULL AND _reread_{name} IS NOT NULL)"
            if name in repairs
            else "0L"
        )
        return f"""struct({literal(name)} AS column_name, count(*) - {present_count} AS missing,
                          {repaired_count} AS repaired, {present_count} - count(_read_{name}) - {repaired_count} AS lost)"""

    return (
        cast_df.groupBy(SNAPSHOT_DATE)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"array({', '.join(map(build_counts_sql, cast_types))}) AS tallies"),
        )
        .selectExpr(
            f"{literal(feed.name)} AS table_name",
            SNAPSHOT_DATE,
            "row_count",
            "inline(tallies)",
        )
        .select(
            "table_name",
            "column_name",
            SNAPSHOT_DATE,
            "row_count",
            "missing",
            "repaired",
            "lost",
        )
    )
