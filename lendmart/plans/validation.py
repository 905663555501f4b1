"""Deduplicate the ledger and the feature store to one valid row per key.

Exact duplicates are collapsed into one row, with the row count in `copies`. Rows with a null id,
and all versions of a key with conflicting rows, are quarantined: no version takes precedence.

Reports and models read from these tables. With one row per loan or customer per month, every
per-loan and per-customer window is bounded by the number of months in the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.months import Months
from lendmart.operators.dedupe import (
    select_consistent_rows,
    collapse_by_key,
    deduplicate_with_counts,
)
from lendmart.operators.joins import skew_aware_left_join
from lendmart.plans.gold import prefix_conflicting_columns
from lendmart.runtime import parallel_map, materialize
from lendmart.schemas import CUSTOMER_KEY, LOAN_KEY
from lendmart.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class ValidationResult:
    """Valid rows, and quarantined rows with a `reason` of 'null_key' or 'conflict'."""

    valid: DataFrame
    quarantined: DataFrame

    def store(self, base_path: str, months: Months) -> DataFrame:
        """Write the `valid` and `quarantine` tables under `base_path` and read `valid` back."""
        spark = self.valid.sparkSession
        outputs = {"valid": self.valid, "quarantine": self.quarantined}
        tables = {
            name: SnapshotTable(spark, f"{base_path}/{name}", df.columns)
            for name, df in outputs.items()
        }
        parallel_map(
            spark, lambda name: tables[name].replace(outputs[name], months), outputs
        )
        return tables["valid"].read(months)


def validated_ledger(ledger: DataFrame, mob: int | None = None) -> DataFrame:
    """Return the silver ledger's valid rows, filtered to month on book `mob` if given."""
    predicate = "true" if mob is None else f"mob = {int(mob)}"
    return select_consistent_rows(
        collapse_by_key(ledger, LOAN_KEY, predicate), ledger.columns
    )


def validate_ledger(ledger: DataFrame) -> ValidationResult:
    """Split the silver ledger into valid rows (as in `validated_ledger`) and quarantined rows."""
    collapsed_df = materialize(collapse_by_key(ledger, LOAN_KEY), "ledger-keys")
    invalid_df = _select_invalid_rows(
        ledger, _find_conflicting_keys(collapsed_df, LOAN_KEY), LOAN_KEY
    )
    return ValidationResult(
        select_consistent_rows(collapsed_df, ledger.columns),
        _with_rejection_reason(deduplicate_with_counts(invalid_df), LOAN_KEY),
    )


def validated_features(
    attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> DataFrame:
    """Compute the feature store's valid rows from the three silver tables.

    A key's feature rows are consistent if and only if its rows are consistent within each table.
    The tables are therefore deduplicated before the join, so duplicates multiply `copies` instead
    of causing join fan-out.
    """
    tables = _prepare_customer_tables(attributes, financials, clickstream)
    return _select_consistent_features(_collapse_features_by_key(tables), tables)


def validate_features(
    attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> ValidationResult:
    """Split the feature store into valid rows (as in `validated_features`) and quarantined rows."""
    tables = _prepare_customer_tables(attributes, financials, clickstream)
    collapsed_df = materialize(_collapse_features_by_key(tables), "feature-keys")
    conflicting_keys_df = _find_conflicting_keys(collapsed_df, CUSTOMER_KEY)

    def deduplicate_invalid_rows(table_index: int) -> DataFrame:
        invalid_df = _select_invalid_rows(
            tables[table_index], conflicting_keys_df, CUSTOMER_KEY
        )
        return materialize(
            deduplicate_with_counts(invalid_df, f"copies_{table_index}"), "versions"
        )

    left_df, *right_dfs = parallel_map(
        attributes.sparkSession, deduplicate_invalid_rows, range(len(tables))
    )
    versions_df = skew_aware_left_join(left_df, right_dfs, CUSTOMER_KEY)
    count_columns = [f"copies_{i}" for i in range(len(tables))]
    quarantined_df = versions_df.withColumn(
        "copies", F.expr(_product_sql(count_columns))
    ).drop(*count_columns)
    return ValidationResult(
        _select_consistent_features(collapsed_df, tables),
        _with_rejection_reason(quarantined_df, CUSTOMER_KEY),
    )


def _prepare_customer_tables(
    attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> list[DataFrame]:
    return [
        attributes,
        *prefix_conflicting_columns(attributes, financials, clickstream),
    ]


def _collapse_features_by_key(tables: Sequence[DataFrame]) -> DataFrame:
    """Return one row per key of the first table, with each table's version, total copies and a consistency flag."""
    table_indices = range(len(tables))
    joined_df, *right_dfs = (
        collapse_by_key(table, CUSTOMER_KEY).toDF(
            *CUSTOMER_KEY, f"version_{i}", f"copies_{i}", f"agreed_{i}"
        )
        for i, table in enumerate(tables)
    )
    for right_df in right_dfs:
        joined_df = joined_df.join(right_df, list(CUSTOMER_KEY), "left")
    return joined_df.selectExpr(
        *CUSTOMER_KEY,
        *(f"version_{i}" for i in table_indices),
        f"{_product_sql([f'copies_{i}' for i in table_indices])} AS copies",
        " AND ".join(f"coalesce(agreed_{i}, true)" for i in table_indices)
        + " AS agreed",
    )


def _select_consistent_features(
    collapsed_df: DataFrame, tables: Sequence[DataFrame]
) -> DataFrame:
    left_columns = (
        name if name in CUSTOMER_KEY else f"version_0.{quoted(name)}"
        for name in tables[0].columns
    )
    right_columns = (f"version_{i}.*" for i in range(1, len(tables)))
    return collapsed_df.filter("agreed").selectExpr(
        *left_columns, *right_columns, "copies"
    )


def _product_sql(count_columns: Sequence[str]) -> str:
    return " * ".join(f"coalesce({column}, 1)" for column in count_columns)


def _find_conflicting_keys(collapsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with conflicting rows, materialized so that Spark has an accurate size estimate."""
    return materialize(collapsed_df.filter("NOT agreed").select(*keys), "conflicts")


def _select_invalid_rows(
    df: DataFrame, conflicting_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    conflicting_rows_df = df.join(conflicting_keys_df, list(keys), "left_semi")
    return df.filter(F.col(keys[0]).isNull()).unionByName(conflicting_rows_df)


def _with_rejection_reason(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "reason", F.expr(f"IF({keys[0]} IS NULL, 'null_key', 'conflict')")
    )
