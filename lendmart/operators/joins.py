"""Skew-aware left joins that use salting to spread a hot key across many tasks.

Spark's adaptive skew handling can split only the left side of a left join, and not even that when
the join shares its shuffle with another join, an aggregate or a window. So these joins count the
rows per key first. If no key is hot they are plain joins. Otherwise each side of a hot key is split
into salt buckets, and every combination of salt values is joined as a separate key.

Stored tables record their frequent keys at write time, so `skew_aware_left_join` can skip the full count.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lendmart.functions.sqltext import quoted
from lendmart.operators.conform import is_one_of
from lendmart.runtime import create_local_dataframe

# A key is hot when it makes one task join more rows than this.
ROWS_PER_TASK = 50_000

# Limits the size of the broadcast hot-key table. Any further key is joined without salting; it then
# accounts for less than 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000

# Maximum number of splits of a hot key per shuffle partition.
MAX_SPLITS_PER_PARTITION = 8

# Salt buckets per key in `salted_filter_join`. Adaptive execution can split them further.
FILTER_JOIN_SALT_BUCKETS = 32

# Lets Spark join inputs that are co-partitioned on a subset of the join keys without another shuffle.
GROUPED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def skew_aware_left_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    frequent: Collection[int] | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Left join each of `right_dfs` to `left` on the keys; any side may have any number of duplicate keys.

    Null keys never match and duplicate keys multiply rows. The output has the columns of `left`, in
    order, followed by the non-key columns of each right DataFrame.

    `frequent` holds the `xxhash64` of the values of the first key that are frequent on any side.
    If it is empty, no job runs before the join; otherwise only the rows with those values are
    counted. It affects performance only, never the result.

    `group` is a numeric partitioning expression derived from the keys. Except for salted hot keys,
    each group is joined by one task, so its rows can be written together without another shuffle.
    This requires a session configured with `GROUPED_JOIN_SETTINGS`.
    """
    columns = left.columns + [
        name for right in right_dfs for name in right.columns if name not in keys
    ]
    right_dfs = [right.dropna(subset=list(keys)) for right in right_dfs]
    if frequent is None:
        joined = _joined(
            left,
            right_dfs,
            keys,
            _find_hot_keys([left, *right_dfs], keys, rows_per_task),
            group,
        )
        return joined.selectExpr(*map(quoted, columns))

    has_key = F.col(quoted(keys[0])).isNotNull()
    hashed_dfs = (
        df.withColumn("_hash", F.xxhash64(quoted(keys[0]))) for df in (left, *right_dfs)
    )
    candidate_dfs = (df.filter(is_one_of("_hash", frequent)) for df in hashed_dfs)
    hot_keys = (
        _find_hot_keys(list(candidate_dfs), keys, rows_per_task) if frequent else None
    )
    joined = _joined(left.filter(has_key), right_dfs, keys, hot_keys, group)
    null_key_df = left.filter(~has_key)
    if group is not None:
        null_key_df = null_key_df.withColumn("_group", group).hint(
            "rebalance", "_group"
        )
    return joined.unionByName(null_key_df, allowMissingColumns=True).selectExpr(
        *map(quoted, columns)
    )


def lookup_join(
    left: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    key_rows: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join a lookup table with few rows per key, on the keys and an optional extra condition.

    Detecting hot keys requires a scan of `left`. If that is expensive, materialize it first or pass
    `key_rows`, a cheaper DataFrame with a similar key distribution; the result is the same.
    """
    columns = left.columns + [name for name in lookup_df.columns if name not in keys]
    hot_keys = _find_hot_keys(
        [left if key_rows is None else key_rows], keys, rows_per_task
    )
    if hot_keys is not None:
        left, lookup_df = _add_salt(left, 0, hot_keys, keys), _add_salt(
            lookup_df, None, hot_keys, keys
        ).drop("_slices_0")
        keys = [*keys, "_slice_0"]
    lookup_df = lookup_df.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    keys_match = F.expr(
        " AND ".join(f"{quoted(key)} = {quoted('_table_' + key)}" for key in keys)
    )
    joined = left.join(
        lookup_df, keys_match if condition is None else keys_match & condition, "left"
    )
    return joined.selectExpr(*map(quoted, columns))


def as_of_join(
    left: DataFrame,
    history: DataFrame,
    key: str,
    left_date: str,
    history_date: str,
    strictly_before: bool = False,
    key_rows: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join each left row to the latest history row with the same key that is dated on or before it.

    `history` must have at most one row per key and date, so the number of dates bounds the rows per
    key. Unmatched left rows get nulls. See `lookup_join` for `key_rows`.
    """
    intervals = history.withColumn(
        "_until",
        F.lead(history_date).over(Window.partitionBy(key).orderBy(history_date)),
    )
    as_of = quoted(left_date)
    valid_from = quoted(history_date)
    start_op, end_op = ("<", "<=") if strictly_before else ("<=", "<")
    in_interval = F.expr(
        f"{valid_from} {start_op} {as_of} AND (_until IS NULL OR {as_of} {end_op} _until)"
    )
    return lookup_join(
        left, intervals, [key], in_interval, key_rows, rows_per_task
    ).drop("_until")


def salted_filter_join(
    df: DataFrame, keys_df: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Run a salted 'left_semi' or 'left_anti' join against a key list that is too large to broadcast.

    `df` is read once and no keys are counted: its rows are salted by input partition, and `keys_df`
    is replicated for every salt value. So `keys_df` should be much smaller than `df`.
    """
    salted = df.withColumn("_slice", F.spark_partition_id() % FILTER_JOIN_SALT_BUCKETS)
    replicated = keys_df.withColumn(
        "_listed_slice", F.expr(f"explode(sequence(0, {FILTER_JOIN_SALT_BUCKETS - 1}))")
    )
    salts_match = F.col("_slice") == F.col("_listed_slice")
    # Spark's size estimate ignores the replication, so without the hint it might broadcast this side.
    return salted.join(replicated.hint("merge"), condition & salts_match, how).drop(
        "_slice"
    )


def _joined(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    group: Column | None,
) -> DataFrame:
    group_cols = [] if group is None else ["_group"]
    if group_cols:
        left, *right_dfs = (df.withColumn("_group", group) for df in (left, *right_dfs))
    if hot_keys is None:
        left, *right_dfs = (
            df.repartition(*group_cols) if group_cols else df
            for df in (left, *right_dfs)
        )
        return reduce(
            lambda acc, right: acc.join(right, [*keys, *group_cols], "left"),
            right_dfs,
            left,
        )

    sides = range(len(right_dfs) + 1)
    salt_cols = [f"_slice_{side}" for side in sides]
    # Use a fixed number of partitions, because small inputs can still fan out into a large output.
    joined = _add_salt(left, 0, hot_keys, keys).repartition(
        _get_shuffle_partitions(left), *(group_cols or keys), *salt_cols
    )
    for side, right in enumerate(right_dfs, start=1):
        salted = _add_salt(right, side, hot_keys, keys).drop(
            *(f"_slices_{other}" for other in sides)
        )
        joined = joined.join(
            salted.withColumn(f"_found_{side}", F.lit(True)),
            [*keys, *group_cols, *salt_cols],
            "left",
        )
        # A side is only split if it has rows for the key, so an empty salt bucket must not yield a row of nulls.
        joined = joined.filter(f"_found_{side} OR _slices_{side} = 1")
    return joined


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hot keys with the number of salt buckets for each join side, or None if no key is hot."""
    sides = range(len(dfs))
    tagged_dfs = [
        df.selectExpr(*map(quoted, keys), f"{side} AS _side")
        for side, df in enumerate(dfs)
    ]
    hot_key_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*keys)
        .agg(*(F.expr(f"count_if(_side = {side}) AS _rows_{side}") for side in sides))
        .withColumn(
            "_work", F.expr(" * ".join(f"greatest(_rows_{side}, 1D)" for side in sides))
        )
        .filter(f"_work > {rows_per_task}")
        .orderBy(F.desc("_work"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    max_splits = MAX_SPLITS_PER_PARTITION * _get_shuffle_partitions(dfs[0])
    salt_plan = [
        (
            *row[: len(keys)],
            *_compute_salt_counts(row[len(keys) : -1], rows_per_task, max_splits),
        )
        for row in hot_key_counts
    ]
    fields = [StructField(f"_hot_{key}", dfs[0].schema[key].dataType) for key in keys]
    fields += [StructField(f"_slices_{side}", IntegerType()) for side in sides]
    return create_local_dataframe(dfs[0].sparkSession, salt_plan, StructType(fields))


def _compute_salt_counts(
    row_counts: Sequence[int], rows_per_task: int, max_splits: int
) -> list[int]:
    """Double the salt count of the side with the largest buckets until a bucket combination fits one task."""
    salt_counts = [1] * len(row_counts)
    bucket_sizes = [max(count, 1) for count in row_counts]
    while (
        math.prod(bucket_sizes) > rows_per_task and math.prod(salt_counts) < max_splits
    ):
        largest_side = bucket_sizes.index(max(bucket_sizes))
        salt_counts[largest_side] *= 2
        bucket_sizes[largest_side] = math.ceil(bucket_sizes[largest_side] / 2)
    return salt_counts


def _add_salt(
    df: DataFrame, own_side: int | None, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign each row one salt value for its own side and replicate it for all salt values of the other sides."""
    sides = range(len(hot_keys.columns) - len(keys))
    # The partition id spreads out identical rows and, unlike a random number, is stable across task retries.
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(map(quoted, df.columns))})"
    is_hot = F.expr(
        " AND ".join(f"{quoted(key)} <=> {quoted('_hot_' + key)}" for key in keys)
    )
    df = (
        df.join(F.broadcast(hot_keys), is_hot, "left")
        .drop(*(f"_hot_{key}" for key in keys))
        .fillna({f"_slices_{side}": 1 for side in sides})
    )
    for side in sides:
        if side == own_side:
            salt_expr = f"IF(_slices_{side} = 1, 0, CAST(pmod({row_hash}, _slices_{side}) AS INT))"
        else:
            salt_expr = f"explode(sequence(0, _slices_{side} - 1))"
        df = df.withColumn(f"_slice_{side}", F.expr(salt_expr))
    return df
