"""Helpers for applying numpy code to size-bounded Arrow batches and summing arrays across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.sqltext import quoted

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20
TARGET_SLICE_SIZE = 1 << 20
ROW_OVERHEAD = 64


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow`, setting the session's batch size limit to `MAX_BATCH_BYTES` unless already configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to `input_col` and return the `keep` columns (default: all) followed by the `output_ddl` fields.

    The input must be a string, binary or array column. `func` receives about 1 MB of it per call,
    or a single oversized value, and returns one array per output field.
    """
    new_fields = StructType.fromDDL(output_ddl)
    replaced_cols = {name.lower() for name in new_fields.names}
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced_cols
    ]
    selected_cols = (
        passthrough_cols
        if input_col in passthrough_cols
        else [*passthrough_cols, input_col]
    )
    # Temporarily alias columns by position, because `mapInArrow` fails on names that need quoting.
    input_df = df.select(
        *(F.col(quoted(name)).alias(f"_{i}") for i, name in enumerate(selected_cols))
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *new_fields.fields]
    )
    input_idx = selected_cols.index(input_col)
    num_passthrough = len(passthrough_cols)
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_idx):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:num_passthrough], *func(batch.column(input_idx))],
                names,
            )

    return map_batches(input_df, process_batches, schema).toDF(
        *passthrough_cols, *new_fields.names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `TARGET_SLICE_SIZE` bytes or elements in `column`."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
        )
        start = 0
        while start < len(end_offsets):
            limit = (end_offsets[start - 1] if start else 0) + TARGET_SLICE_SIZE
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, limit, side="right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with at most `max_bytes` of text in `column`. An oversized row gets its own table.

    Each row counts an extra `ROW_OVERHEAD` bytes, which also bounds the number of rows per table.
    """
    buffer, remaining = [], max_bytes
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD
        )
        while len(lengths):
            num_rows = max(
                int(np.searchsorted(np.cumsum(lengths), remaining, side="right")),
                0 if buffer else 1,
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining = remaining - lengths[:num_rows].sum()
            lengths = lengths[num_rows:]
            if len(lengths):
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], max_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Nulls become empty bytes."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def to_str_list(column: pa.Array) -> list[str]:
    """Convert a string column to a list of strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [value.decode(errors="replace") for value in to_bytes_list(column)]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with `width` columns. Inverse of `to_list_array`."""
    return column.flatten().to_numpy().reshape(-1, width)


def sum_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate all batches into an array of the given shape. `accumulate` adds one batch to an array in place.

    Each task computes partial sums and Spark merges them element-wise, so the driver receives one
    array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(sums, batch)
        indices = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict(
            {"place": indices, "value": sums.ravel()[indices]}
        )

    partial_sums_df = map_batches(df, sum_partition, "place bigint, value double")
    merged = (
        partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.ravel()[merged["place"].to_numpy()] = merged["value"].to_numpy()
    return total
