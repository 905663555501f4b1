"""Streaming query startup and idempotent sinks that tolerate replayed micro-batches."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lendmart.functions.sqltext import quoted
from lendmart.sources.files import read_text_file

# State grows with the number of loans, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Start queries one at a time, since each start temporarily modifies the shared session config.
QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without an `interval`, such as '5 minutes', the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. State store settings not set on the session are applied to this query only."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with QUERY_START_LOCK:
            missing_settings = {
                name: value
                for name, value in STATE_STORE_SETTINGS.items()
                if spark.conf.get(name, None) is None
            }
            try:
                for name, value in missing_settings.items():
                    spark.conf.set(name, value)
                return (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger)
                    .start()
                )
            finally:
                for name in missing_settings:
                    spark.conf.unset(name)

    def query_id(self, spark: SparkSession) -> str:
        """Return the started query's ID, which is stable across restarts but changes with a new checkpoint."""
        return json.loads(read_text_file(spark, f"{self.checkpoint}/metadata"))["id"]

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID.

    A replayed batch overwrites its own partitions, which become visible only once fully written.
    `schema` is the row schema, and `partitions` lists the partition columns that precede `batch_id`.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.withColumn("batch_id", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[*self.partitions, "batch_id"]
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches, including the `batch_id` column."""
        schema = StructType.fromDDL(f"{self.schema}, batch_id bigint")
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )
