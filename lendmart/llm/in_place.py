"""Derive columns that require a shuffle without shuffling the large rows themselves.

Only a small header of each row is shuffled, along with its position: the input partition and the row
number within it. The results are repartitioned to match the input, sorted by row number and zipped
with a second scan of the same partitions. DataFrames have no zip, so that step uses JVM-side RDDs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.runtime import materialize, materialize_with_count

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above them.
ROW_NUMBER_BITS = 33


def with_derived_columns(
    df: DataFrame,
    header_columns: Sequence[Column | str],
    derive_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the columns computed by `derive_columns`, preserving partitioning and row order.

    `derive_columns` receives the `header_columns` and `place` (row position) of every row. It returns
    the new columns with at most one row per `place`; omitted rows get nulls. Shuffle output has no
    deterministic order, so it is materialized first. The job fails if rows change between the two scans.
    """
    spark = df.sparkSession
    # Both scans share this RDD, so the input partitions stay the same even if the cluster is resized.
    source_rdd = df._jdf.javaRDD()
    if "Shuffled" in source_rdd.toDebugString():
        source_rdd = materialize(df, "rows")._jdf.javaRDD()
    source_df = DataFrame(
        spark._jsparkSession.createDataFrame(source_rdd, df._jdf.schema()), spark
    )
    checksum = F.xxhash64(*df.columns)
    indexed_df = source_df.select(
        F.monotonically_increasing_id().alias("place"),
        checksum.alias("checksum"),
        *header_columns,
    )
    headers_df, num_rows = materialize_with_count(indexed_df, "headers")
    derived_df = derive_columns(headers_df.drop("checksum"))
    if not num_rows:
        return df.limit(0).unionByName(
            derived_df.drop("place"), allowMissingColumns=True
        )

    aligned_df = (
        headers_df.select("place", "checksum")
        .join(derived_df, "place", "left")
        .repartitionById(
            source_rdd.getNumPartitions(),
            F.shiftright("place", ROW_NUMBER_BITS).cast("int"),
        )
        .sortWithinPartitions("place")
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").tuple(
        source_df._jdf.encoder(), aligned_df._jdf.encoder()
    )
    zipped = spark._jsparkSession.createDataset(
        source_rdd.zip(aligned_df._jdf.javaRDD()).rdd(), encoder
    )
    is_unchanged = F.assert_true(
        checksum == F.col("checksum"), "the rows changed between two scans"
    ).isNull()
    return (
        DataFrame(zipped.toDF(), spark)
        .select("_1.*", "_2.*")
        .filter(is_unchanged)
        .drop("place", "checksum")
    )
