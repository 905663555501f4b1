"""Reconcile silver and gold snapshots against bronze, and rebuild only the inconsistent ones.

Partial reruns, missing or corrupt files and rule changes all cause inconsistencies. The audit does not
rely on run history: it recomputes each table from stored bronze, the merged deliveries and the
current rules, and compares the rows. Checksums verify the consistent months without shuffling any
data rows; only the remaining months are compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.months import Months, is_in_range, generate_month_starts
from lendmart.plans import gold
from lendmart.plans.datamart import FEATURE_STORE, LABEL_STORE, Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.runtime import (
    parallel_map,
    create_local_dataframe,
    materialize,
    temporary_intermediates,
)
from lendmart.schemas import CUSTOMER_FEEDS, FEEDS, LEDGER, SNAPSHOT_DATE, Feed
from lendmart.sources.snapshots import SnapshotTable, snapshot_of

SCHEMA = (
    "layer string, table_name string, snapshot_date date,"
    " stored_rows bigint, missing_rows bigint, surplus_rows bigint, rebuilt boolean"
)


class SnapshotDiff(NamedTuple):
    """Counts of a snapshot's stored, missing and unexpected rows, including duplicates."""

    stored_rows: int = 0
    missing_rows: int = 0
    surplus_rows: int = 0

    @property
    def exists(self) -> bool:
        return bool(self.missing_rows or self.surplus_rows)


class TableDerivation(NamedTuple):
    """Callbacks that compute a table's expected rows and rebuild selected months."""

    expected: Callable[[], DataFrame]
    rebuild: Callable[[Months], object]


def audit_datamart(
    mart: Datamart,
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    repair: bool = False,
) -> DataFrame:
    """Report the `SnapshotDiff` of each silver and gold table and month, and whether it was `rebuilt`.

    With `repair`, the snapshots that differ are overwritten, silver before gold, and no other file is
    modified. Rerun an interrupted repair to complete it. All the months must exist in bronze.
    """
    spark, tables = mart.spark, mart.tables()
    if repair:
        parallel_map(
            spark,
            lambda table: table.recover(),
            [*tables.values(), *map(mart.deliveries, FEEDS)],
        )

    def get_expected_silver(feed: Feed) -> DataFrame:
        return mart.silver(feed).read(months) if repair else mart.cleaned(feed, months)

    def build_expected_features() -> DataFrame:
        frequent_hashes = mart.frequent_customers(months) if repair else None
        # Both the checksums and the row-level diff read these rows; materializing is cheaper than joining twice.
        return materialize(
            gold.feature_store(
                *map(get_expected_silver, CUSTOMER_FEEDS), frequent_hashes
            ),
            "expected-features",
        )

    def audit_layer(
        layer: str, derivations: Mapping[str, TableDerivation]
    ) -> list[tuple]:
        def audit_table(name: str) -> list[tuple]:
            table = tables[layer, name]
            derivation = derivations[name]
            months_with_files = set(map(snapshot_of, table.files(months)))
            readable_months = [
                month for month in months if str(month) in months_with_files
            ]
            diffs = diff_snapshots(
                table, derivation.expected(), months, readable_months
            )
            # A missing snapshot that had no rows shows no diff, but must be rebuilt to be readable again.
            if repair and (
                invalid_months := [
                    month
                    for month in months
                    if diffs[month].exists or month not in readable_months
                ]
            ):
                derivation.rebuild(invalid_months)
            return [
                (layer, name, month, *diffs[month], repair and diffs[month].exists)
                for month in months
            ]

        return [
            row
            for rows in parallel_map(spark, audit_table, derivations if months else ())
            for row in rows
        ]

    silver_derivations = {
        feed.name: TableDerivation(
            partial(mart.cleaned, feed, months), partial(mart.refine, feed)
        )
        for feed in FEEDS
    }
    gold_derivations = {
        LABEL_STORE: TableDerivation(
            lambda: gold.label_store(get_expected_silver(LEDGER), definition),
            lambda invalid_months: mart.publish_labels(invalid_months, definition),
        ),
        FEATURE_STORE: TableDerivation(build_expected_features, mart.publish_features),
    }
    with temporary_intermediates(spark):
        report = audit_layer("silver", silver_derivations) + audit_layer(
            "gold", gold_derivations
        )
    return create_local_dataframe(spark, report, SCHEMA)


def audit_and_repair(
    spark: SparkSession,
    root: str,
    start: str | date,
    end: str | date,
    dpd: int = DEFAULT_LABEL_DEFINITION.dpd,
    mob: int = DEFAULT_LABEL_DEFINITION.mob,
) -> DataFrame:
    """Repair the months from `start` through `end` that are inconsistent with bronze, and return the audit report."""
    return audit_datamart(
        Datamart(spark, root),
        generate_month_starts(start, end),
        LabelDefinition(dpd, mob),
        repair=True,
    )


def diff_snapshots(
    table: SnapshotTable, expected: DataFrame, months: Months, readable_months: Months
) -> dict[date, SnapshotDiff]:
    """Compare each month of the table with the expected rows. Months not in `readable_months` count as empty.

    Null equals null and NaN equals NaN. A column missing from one side is treated as null on that side.
    """
    signed_df = expected.withColumn("_sign", F.lit(-1))
    if readable_months:
        stored_df = replace(table, skip_damaged=True).read(readable_months)
        signed_df = signed_df.unionByName(
            stored_df.withColumn("_sign", F.lit(1)), allowMissingColumns=True
        )
    columns = [quoted(name) for name in signed_df.columns if name != "_sign"]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    has_mismatch = F.expr(
        f"sum(_sign) <> 0 OR sum(_sign * CAST(xxhash64({hash_args}) AS decimal(20, 0))) <> 0"
    )
    month_stats = (
        signed_df.groupBy(SNAPSHOT_DATE)
        .agg(F.expr("count_if(_sign > 0)"), has_mismatch)
        .collect()
    )
    diffs = dict.fromkeys(months, SnapshotDiff()) | {
        month: SnapshotDiff(count) for month, count, _ in month_stats
    }
    if mismatched_months := [
        month for month, _, is_mismatched in month_stats if is_mismatched
    ]:
        excess_df = (
            signed_df.filter(is_in_range(SNAPSHOT_DATE, mismatched_months))
            .groupBy(*columns)
            .agg(F.sum("_sign").alias("_excess"))
        )
        sums = (F.expr(f"sum(greatest({sign}_excess, 0))") for sign in "-+")
        for month, missing, surplus in (
            excess_df.groupBy(SNAPSHOT_DATE).agg(*sums).collect()
        ):
            diffs[month] = SnapshotDiff(diffs[month].stored_rows, missing, surplus)
    return diffs
