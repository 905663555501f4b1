"""Deduplicate rows, distinguishing exact duplicates from conflicting versions of a key.

Rows are equal when all their columns match, with null equal to null and NaN equal to NaN. Deduplication
uses only aggregates, so partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted


def collapse_by_key(
    df: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Return one row per non-null key, with the key columns, `version`, `copies` and `agreed`.

    `copies` is the key's row count and `agreed` is true if all those rows are identical, in which case
    the `version` struct holds their non-key columns. `agreed` is false if any row of the key fails the
    SQL predicate `condition`. For failing rows, only the key columns are shuffled.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in keys
    )
    return (
        df.dropna(subset=list(keys))
        .selectExpr(
            *map(quoted, keys),
            f"IF({condition}, struct({value_columns_sql}), NULL) AS _values",
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(_values) AS version"),
            F.expr("count(*) AS copies"),
            F.expr(
                "count(_values) = count(*) AND min(_values) = max(_values) AS agreed"
            ),
        )
    )


def select_consistent_rows(
    collapsed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Flatten the `agreed` rows from `collapse_by_key` into the given columns plus `copies`."""
    select_exprs = (
        quoted(name) if name in collapsed_df.columns else f"version.{quoted(name)}"
        for name in columns
    )
    return collapsed_df.filter("agreed").selectExpr(*select_exprs, "copies")


def deduplicate_with_counts(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        F.expr(f"count(*) AS {quoted(count_column)}")
    )
