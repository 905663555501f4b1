"""Single-pass covariances for all column pairs, using pairwise-complete rows.

Hundreds of `corr` aggregates would exceed Spark's code generation limits. Instead, each task computes
partial aggregates with a few matrix products, and Spark merges them per column pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

PER_COLUMN_STATS = ("mean", "squares", "low", "high")
SUMMARY_SCHEMA = "a int, b int, n bigint, products double, " + ", ".join(
    f"{stat}_{side} double" for side in "ab" for stat in PER_COLUMN_STATS
)


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the moments of each column pair that has at least one row where both values are finite.

    Each pair appears once, with `column_a` at or before `column_b` in `columns`. `pair_rows` counts
    its complete rows. Over those, `products` sums the products of the deviations from the means,
    `squares_a` and `squares_b` sum the squared deviations, and `varies` is true if neither column is constant.
    """
    summaries = df.selectExpr(*map(quoted, columns)).mapInArrow(
        _make_partition_summariser(), SUMMARY_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"drift_{side}": F.col(f"mean_{side}")
        - F.sum(F.expr(f"n * mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    names_array = f"array({', '.join(map(literal, columns))})"
    return (
        summaries.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.expr("sum(n) AS pair_rows"),
            F.expr("sum(products + n * drift_a * drift_b) AS products"),
            F.expr("sum(squares_a + n * drift_a * drift_a) AS squares_a"),
            F.expr("sum(squares_b + n * drift_b * drift_b) AS squares_b"),
            F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
        )
        .selectExpr(
            f"{names_array}[a] AS column_a",
            f"{names_array}[b] AS column_b",
            "* EXCEPT (a, b)",
        )
    )


def _make_partition_summariser() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function. It is self-contained, so executors don't need this package installed."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shift = None
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch]
            ).astype(float)
            is_finite = np.isfinite(values)
            if shift is None:
                # Entry [i, j] of each matrix describes column i over the rows where column j is also finite.
                shape = (batch.num_columns, batch.num_columns)
                n, sums, squares, products = (np.zeros(shape) for _ in range(4))
                mins = np.full(shape, np.inf)
                maxs = np.full(shape, -np.inf)
                shift = np.full(batch.num_columns, np.nan)
            # Shift each column by a median to avoid catastrophic cancellation in the sums of squares.
            for index in np.flatnonzero(np.isnan(shift) & is_finite.any(axis=0)):
                shift[index] = np.median(values[is_finite[:, index], index])
            mask = is_finite.astype(float)
            centred = np.where(is_finite, values - shift, 0.0)
            n += mask.T @ mask
            sums += centred.T @ mask
            squares += (centred * centred).T @ mask
            products += centred.T @ centred
            values[~is_finite] = np.nan
            for index in range(batch.num_columns):
                valid_rows = values[is_finite[:, index]]
                mins[:, index] = np.fmin(
                    mins[:, index], np.fmin.reduce(valid_rows, axis=0, initial=np.inf)
                )
                maxs[:, index] = np.fmax(
                    maxs[:, index], np.fmax.reduce(valid_rows, axis=0, initial=-np.inf)
                )
        if shift is None:
            return
        a, b = np.nonzero(np.triu(n))
        count = n[a, b]
        summary = {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": count.astype(np.int64),
            "products": products[a, b] - sums[a, b] * sums[b, a] / count,
        }
        for side, (i, j) in {"a": (a, b), "b": (b, a)}.items():
            summary[f"mean_{side}"] = shift[i] + sums[i, j] / count
            summary[f"squares_{side}"] = squares[i, j] - sums[i, j] ** 2 / count
            summary[f"low_{side}"] = mins[i, j]
            summary[f"high_{side}"] = maxs[i, j]
        yield pa.RecordBatch.from_pydict(summary)

    return summarise_partition
