"""Monitoring metrics for late deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.functions.casts import lenient_cast
from lendmart.schemas import SNAPSHOT_DATE, Feed
from lendmart.sources.published import publish, read_published
from lendmart.streaming.outputs import Schedule

# Derived from epoch seconds so the result is independent of the session time zone.
UTC_DAY_SQL = "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"


@dataclass(frozen=True)
class LateDeliveryMonitor:
    """Reports the late row count, mean lag and oldest month to reprocess, per feed and UTC day.

    `undated` counts rows with no parseable snapshot date, which are excluded from the lag. The state
    is only one row per feed and day, so the full table is published after each micro-batch.
    """

    spark: SparkSession
    path: str

    def start(
        self, delivery_streams: Mapping[Feed, DataFrame], schedule: Schedule
    ) -> StreamingQuery:
        delivery_date_dfs = (
            stream_df.select(
                F.lit(feed.name).alias("table_name"),
                F.expr(UTC_DAY_SQL).alias("received_day"),
                lenient_cast(SNAPSHOT_DATE, "date").alias(SNAPSHOT_DATE),
            )
            for feed, stream_df in delivery_streams.items()
        )
        daily_metrics_df = (
            reduce(DataFrame.unionByName, delivery_date_dfs)
            .groupBy("table_name", "received_day")
            .agg(
                F.expr("count(*) AS deliveries"),
                F.expr("count_if(snapshot_date IS NULL) AS undated"),
                F.expr("avg(datediff(received_day, snapshot_date)) AS mean_lag_days"),
                F.expr("min(snapshot_date) AS oldest_snapshot"),
            )
        )
        return schedule.for_each_batch(
            daily_metrics_df,
            "complete",
            lambda batch_df, _: publish(batch_df.hint("rebalance"), self.path),
        )

    def read(self) -> DataFrame:
        return read_published(self.spark, self.path)
