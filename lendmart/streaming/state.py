"""Stateful deduplication for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating null as equal to null, NaN to NaN and 0 to -0.

    The state store holds a SHA-256 digest per row instead of the full row. No watermark is used.
    """
    # Adding zero normalizes -0 to 0.
    normalized_columns = (
        (
            F.col(quoted(name)) + 0
            if dtype in ("float", "double")
            else F.col(quoted(name))
        ).alias(name)
        for name, dtype in stream_df.dtypes
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*normalized_columns)), 256))
    return (
        stream_df.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
