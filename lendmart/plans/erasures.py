"""Registry of erased customers, checked by every load so their data is never re-ingested."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators.joins import salted_filter_join
from lendmart.sources.files import exists, resolve_hadoop_path

# Maximum on-disk size at which the registry is still broadcast.
BROADCAST_BYTES = 10 << 20


def person(customer_id: Column) -> Column:
    """Normalize a customer ID by trimming spaces and uppercasing ASCII letters. Null or blank IDs become null."""
    trimmed = F.trim(customer_id)
    # translate() is slow, so skip it for IDs that are already uppercase.
    uppercased = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(
        trimmed != "",
        F.when(F.upper(trimmed) == trimmed, trimmed).otherwise(uppercased),
    )


@dataclass(frozen=True)
class ErasureRegistry:
    """Append-only Parquet table of erased customer IDs, with the single column `person`.

    Lookups use a broadcast join while the table is small. Above that size they use a salted join,
    so that hot keys such as a pooled account or null IDs do not skew a single task.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.range(0).selectExpr("string(id) AS person")
        return self.spark.read.schema("person string").parquet(self.path)

    def exist(self) -> bool:
        return exists(self.spark, self.path)

    def add(self, persons: DataFrame) -> None:
        persons.join(self.read(), "person", "left_anti").write.parquet(
            self.path, mode="append"
        )

    def rows_of_erased(self, rows: DataFrame) -> DataFrame:
        return self._joined(rows, "left_semi")

    def skip(self, rows: DataFrame) -> DataFrame:
        """Filter out rows of erased customers. Input without a `customer_id` column is returned unchanged."""
        if "customer_id" not in map(str.lower, rows.columns) or not exists(
            self.spark, self.path
        ):
            return rows
        return self._joined(rows, "left_anti")

    def skip_lines(self, lines: DataFrame) -> DataFrame:
        """Filter out unparsed lines whose `raw_line` contains an erased ID delimited by commas or quotes."""
        if not exists(self.spark, self.path):
            return lines
        tokens = lines.select(
            "raw_line", F.explode(F.split("raw_line", '[,"]')).alias("customer_id")
        )
        erased_lines = (
            self.rows_of_erased(tokens)
            .selectExpr("raw_line AS _erased_line")
            .distinct()
        )
        return lines.join(
            erased_lines, F.col("raw_line") == F.col("_erased_line"), "left_anti"
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        erased_ids = self.read().toDF("_erased_person")
        is_erased = person(F.col("customer_id")) == F.col("_erased_person")
        if self._stored_bytes() <= BROADCAST_BYTES:
            return rows.join(F.broadcast(erased_ids), is_erased, how)
        return salted_filter_join(rows, erased_ids, is_erased, how)

    def _stored_bytes(self) -> int:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )
