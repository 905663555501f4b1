"""Interleave sources with Pfair scheduling so that every range of the mix matches the target weights.

Each source is shuffled and split into blocks. For a source with share w of the mix, block k is released
at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned to the released block
with the earliest deadline, which keeps every source less than one block from its share at all times
(Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

A source that is too small for its weight doesn't end the mix. All of its rows are spread evenly, and the
other sources split the remainder by their exact weights. Only built-in Spark functions are used, and
there is no limit on the number of sources or on the weights.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted
from lendmart.llm.pfair import assign_slots
from lendmart.runtime import materialize

log = logging.getLogger(__name__)

# Each source is ranked in 2 ** SHARD_BITS independent shards, regardless of its size.
SHARD_BITS = 10
DEADLINES_PER_CELL = 1 << 12

# Weights are scaled to millionths and multiplied as integers of this type.
WEIGHT_SCALE = 1_000_000
WIDE_INTEGER_TYPE = "decimal(38, 0)"

# A mapping from source to weight, or a DataFrame with `source` and `weight` columns.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class StoppingPolicy:
    """Controls the length of a mix. Rows beyond a source's share of that length are surplus.

    The mix continues until the exhausted sources account for more than `dry_share` of all rows, and
    until it includes at least `min_kept` of all rows.
    """

    dry_share: float = 0.1
    min_kept: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.dry_share < 1 and 0 <= self.min_kept <= 1):
            raise ValueError(
                "dry_share and min_kept are shares, and dry_share must be below 1"
            )


# Produces the longest mix in which every source keeps its full weight.
STRICT_STOPPING = StoppingPolicy(0, 0)


def compute_temperature_weights(
    documents: DataFrame, source_column: str = "source", temperature: float = 2.0
) -> DataFrame:
    """Return each `source`, including null, with `weight` = row count ** (1 / `temperature`), so none dominates."""
    source_counts = documents.groupBy(
        F.col(quoted(source_column)).alias("source")
    ).count()
    return source_counts.select(
        "source", F.pow("count", 1 / temperature).alias("weight")
    )


def build_schedule(
    documents: DataFrame,
    weights: Weights,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = 4,
    length: StoppingPolicy = StoppingPolicy(),
    seed: int = 0,
) -> DataFrame:
    """Add `target_share`, `block`, `release`, `deadline`, `slot`, `position` and `in_mix` to every row.

    Ordering by `position` gives the mix, followed by the surplus rows, for which `in_mix` is false.
    A source's last block may be partial.

    Null is treated as a regular source. Weights of sources without rows are ignored. Rows of a
    source without a positive weight are excluded from the mix, and their other new columns are null.
    Deadline ties are broken by source name. Rows with duplicate or null ids get adjacent
    positions in arbitrary order. Empty input returns no rows.
    """
    scheduled = _placed(
        documents, weights, id_column, source_column, block_rows, length, seed
    )
    schedule_columns = set(scheduled.columns) - {"document"}
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in schedule_columns
    ]
    return scheduled.select(
        *(F.col("document")[name].alias(name) for name in passthrough_columns),
        *scheduled.columns[1:],
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = 4,
    length: StoppingPolicy = StoppingPolicy(),
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `build_schedule` includes in the mix, in schedule order, with only the input columns."""
    scheduled = _placed(
        documents, weights, id_column, source_column, block_rows, length, seed
    )
    return scheduled.filter("in_mix").orderBy("position").select("document.*")


def build_source_report(
    scheduled: DataFrame, source_column: str = "source"
) -> DataFrame:
    """Return `target_share`, `rows_in_mix` and `rows_left_out` for each source in a `build_schedule` result."""
    counts = F.expr("count_if(in_mix) AS rows_in_mix"), F.expr(
        "count_if(NOT in_mix) AS rows_left_out"
    )
    return scheduled.groupBy(quoted(source_column), "target_share").agg(*counts)


def _placed(
    documents: DataFrame,
    weights: Weights,
    id_column: str,
    source_column: str,
    block_rows: int,
    length: StoppingPolicy,
    seed: int,
) -> DataFrame:
    """Return each row as a `document` struct, followed by its schedule columns."""
    if block_rows < 1:
        raise ValueError("blocks need at least one row")
    weights = _build_weight_table(documents.sparkSession, weights)
    id_hash = F.xxhash64(F.lit(seed), quoted(id_column))
    rows = documents.select(
        F.struct("*").alias("document"),
        _source_key(F.col(quoted(source_column))),
        id_hash.alias("draw"),
        F.shiftright(id_hash, 64 - SHARD_BITS).alias("shard"),
    )
    ranks = _with_group_rank(
        rows.drop("document"), ["source"], ["shard"], ["draw"]
    ).drop("draw")
    ranks = materialize(
        ranks.withColumn("block", F.expr(f"rank DIV {block_rows}")), "ranks"
    )
    source_sizes = ranks.groupBy("source").agg(
        F.count("*").alias("rows"), F.expr("max(block) + 1 AS blocks")
    )
    sources = _with_rates(
        materialize(source_sizes.join(weights, "source"), "sources"), block_rows, length
    )
    blocks = _schedule_blocks(
        ranks.filter(f"rank % {block_rows} = 0").select("source", "block"), sources
    )

    position_expr = f"slot * {block_rows} + rank % {block_rows} AS position"
    placement_expr = f"struct(target_share, block, release, deadline, slot, {position_expr}, in_mix) AS place"
    placements = ranks.join(blocks, ["source", "block"]).selectExpr(
        "source", "shard", "within", placement_expr
    )
    # Attach placements in the same shuffle that ranks the rows, to avoid shuffling the text twice.
    rank_window = Window.partitionBy("source", "shard").orderBy(
        F.asc_nulls_last("draw")
    )
    return (
        rows.unionByName(placements, allowMissingColumns=True)
        .withColumn(
            "within", F.coalesce("within", F.row_number().over(rank_window) - 1)
        )
        .withColumn(
            "place",
            F.max("place").over(Window.partitionBy("source", "shard", "within")),
        )
        .filter("draw IS NOT NULL")
        .select("document", "place.*")
        .fillna(False, ["in_mix"])
    )


def _source_key(source: Column) -> Column:
    """Return a non-null `source` join key that sorts by name, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~")).alias(
        "source"
    )


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be numbers of 0 or more")
        value_rows = (
            f"({literal(name)}, {literal(float(weight))})"
            for name, weight in [*weights.items(), ("", 0)]
        )
        weights = spark.sql(f"VALUES {', '.join(value_rows)}").toDF("source", "weight")
    scaled_weight = F.expr(
        f"CAST(greatest(1, sum(weight) * {WEIGHT_SCALE}D) AS {WIDE_INTEGER_TYPE}) AS weight"
    )
    return (
        weights.filter("weight > 0")
        .groupBy(_source_key(F.col("source")))
        .agg(scaled_weight)
    )


def _with_group_rank(
    df: DataFrame,
    group_by: Sequence[str],
    shard_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add each row's zero-based index `within` its shard and `rank` in its group. Each sort covers only one shard."""
    keys = [*group_by, *shard_by]
    preceding_shards = (
        Window.partitionBy(*group_by)
        .orderBy(*shard_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(keys)
        .count()
        .select(*keys, F.sum("count").over(preceding_shards).alias("before"))
    )
    ranked = df.withColumn(
        "within", F.row_number().over(Window.partitionBy(keys).orderBy(*order_by)) - 1
    )
    return (
        ranked.join(offsets, keys)
        .withColumn("rank", F.expr("coalesce(before, 0) + within"))
        .drop("before")
    )


def _with_rates(
    sources: DataFrame, block_rows: int, length: StoppingPolicy
) -> DataFrame:
    """Add `rate` and `unit`, where rate / unit is how many of a source's blocks fit in the mix, capped at its total."""
    exhaustion_window = Window.orderBy("dry_at")
    # Sources that are exhausted at the same point are aggregated into one row.
    exhaustion_points = (
        sources.groupBy(F.expr("blocks / double(weight) AS dry_at"))
        .agg(
            F.sum("rows"),
            F.expr("sum(double(weight))"),
            F.expr("min(struct(blocks, weight))"),
        )
        .toDF("dry_at", "rows", "weights", "last")
        .withColumns(
            {
                f"dry_{name}": F.sum(name).over(exhaustion_window)
                for name in ("rows", "weights")
            }
        )
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(Window.partitionBy())
                for name in ("rows", "weights")
            }
        )
        .withColumn(
            "kept",
            F.expr(
                f"dry_rows + greatest(0, {block_rows} * dry_at * (all_weights - dry_weights))"
            ),
        )
    )
    stop_condition = f"dry_rows > {length.dry_share}D * all_rows AND kept >= {length.min_kept}D * all_rows"
    cutoff = exhaustion_points.filter(stop_condition).orderBy("dry_at").first()
    if cutoff:
        log.info(
            "the mix takes about %d of %d rows; source_report tells whose are left out",
            cutoff.kept,
            cutoff.all_rows,
        )
    cutoff_blocks, cutoff_weight = (
        f"CAST({value} AS {WIDE_INTEGER_TYPE})"
        for value in (cutoff.last if cutoff else (1, 1))
    )
    return sources.selectExpr(
        "*",
        f"least(weight * {cutoff_blocks}, blocks * {cutoff_weight}) AS rate",
        f"{cutoff_weight} AS unit",
    )


def _schedule_blocks(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each block's `target_share`, `release`, `deadline`, `slot` and `in_mix`. Surplus is also spread evenly."""
    sources = sources.selectExpr(
        "*", "(rate + unit - 1) DIV unit AS quota", "blocks - quota AS spare"
    )
    totals = sources.agg(*map(F.sum, ("rate", "quota", "spare"))).first()
    total_rate, total_quota, total_surplus = (
        f"CAST({total or 0} AS {WIDE_INTEGER_TYPE})" for total in totals
    )
    block_windows = blocks.join(sources, "source").selectExpr(
        "source",
        "block",
        f"double(rate) / double({total_rate}) AS target_share",
        f"{total_rate} DIV unit AS whole_slots",
        f"({total_rate} + unit - 1) DIV unit AS end_of_mix",
        "block >= quota AS is_spare",
        f"IF(is_spare, ({total_quota} * spare + (block - quota) * {total_surplus}) DIV spare, block * {total_rate} DIV rate) AS release",
        f"""1 + IF(is_spare, ({total_quota} * spare + (block - quota + 1) * {total_surplus} - 1) DIV spare,
                             ((block + 1) * {total_rate} - 1) DIV rate) AS deadline""",
        f"deadline DIV {DEADLINES_PER_CELL} AS cell",
    )
    ranked = _with_group_rank(
        block_windows, [], ["is_spare", "cell"], ["deadline", "source"]
    ).withColumnRenamed("rank", "priority")
    jobs = materialize(ranked.drop("within"), "blocks")
    slots = materialize(
        assign_slots(jobs, (totals[1] or 0) + (totals[2] or 0)), "slots"
    )
    return jobs.join(slots, "priority").withColumn(
        "in_mix", F.expr("slot < whole_slots OR deadline <= end_of_mix")
    )
