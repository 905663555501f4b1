"""Upsert changes into a table, keeping the latest delivery for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the `order_by` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    values_sql, order_sql = (
        ", ".join(map(quoted, names)) for names in (value_cols, order_by)
    )
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({values_sql}), struct({order_sql})) AS _newest")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_newest.{quoted(name)}"
            for name in df.columns
        )
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert each change, replacing all target rows with its key, unless a newer change was already applied.

    `changes` must have one row per key. Target rows keep the `order_by` columns of the change that
    wrote them (null if there was none), so the upsert is idempotent and order-independent.
    """
    is_from_change = F.col(order_by[0]).isNotNull()
    unchanged_df = target.filter(~is_from_change).join(changes, list(keys), "left_anti")
    candidates_df = target.filter(is_from_change).unionByName(
        changes, allowMissingColumns=True
    )
    return get_latest_per_key(candidates_df, keys, order_by).unionByName(
        unchanged_df, allowMissingColumns=True
    )
