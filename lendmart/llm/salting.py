"""Key salting for joining rows to their group's aggregates when group sizes are skewed.

Each row gets one of `NUM_SALTS` salts from a hash of its id. The aggregation records which salts occur
in each group and replicates the group's aggregates only to those. A hot key is therefore spread over
many tasks, small groups add no overhead, and no extra pass is needed to detect skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One salt per bit of a long. Adaptive query execution can split skewed partitions further.
NUM_SALTS = 64


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a `salt` column. It is deterministic, so a retried task partitions its rows the same way."""
    return df.withColumn("salt", F.expr(f"int(pmod(xxhash64({salt_by}), {NUM_SALTS}))"))


def salt_bitmask() -> Column:
    """Return the aggregate expression `salts`, a bitmask of the salts present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Explode the `salts` bitmask into one row per `salt`."""
    set_bits_expr = (
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    single_bit_expr = "array(bit_count(salts - 1))"
    salt_array_expr = (
        f"IF(salts > 0 AND bit_count(salts) = 1, {single_bit_expr}, {set_bits_expr})"
    )
    return groups_df.withColumn("salt", F.explode(F.expr(salt_array_expr))).drop(
        "salts"
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Join each row to its group's `agg_exprs`, keeping only the groups that satisfy `having`.

    The key must not be null. The input is scanned twice.
    """
    df = with_salt(df, salt_by)
    groups_df = (
        df.groupBy(key).agg(salt_bitmask(), *map(F.expr, agg_exprs)).filter(having)
    )
    return df.join(explode_salts(groups_df), [key, "salt"]).drop("salt")


def top_n_per_group(
    df: DataFrame, key: str, salt_by: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `rank`. Takes the top `n` per salt first to limit skew."""

    def take_top_n(candidates_df: DataFrame, *partition_keys: str) -> DataFrame:
        ranked_df = candidates_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col("rank") <= n)

    return take_top_n(take_top_n(with_salt(df, salt_by), key, "salt").drop("salt"), key)
