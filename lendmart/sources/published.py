"""Published tables that are fully overwritten on each write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.sources.snapshots import SnapshotTable

EDITION, CURRENT = "edition", "current"


def publish(df: DataFrame, path: str) -> None:
    """Publish `df` as the table's current version. The previous version stays readable until `df` is written.

    A plain overwrite would first delete everything at the path, including unrelated files.
    """
    table = SnapshotTable(df.sparkSession, path, partition=EDITION)
    table.replace(df.withColumn(EDITION, F.lit(CURRENT)), [CURRENT], rebalance=False)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return SnapshotTable(spark, path, partition=EDITION).read([CURRENT]).drop(EDITION)
