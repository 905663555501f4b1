"""Reader for the raw feed archive, a directory with one Parquet table of string columns per feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendmart.runtime import parallel_map
from lendmart.schemas import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LEDGER, Feed

FEED_TABLES = {
    CLICKSTREAM: "customer_clickstream",
    ATTRIBUTES: "customer_attributes",
    FINANCIALS: "customer_financials",
    LEDGER: "loan_daily",
}
BRANCH_LINES_TABLE = "financials_csv_lines"


@dataclass(frozen=True)
class Archive:
    """Reads archived tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def feed(self, feed: Feed) -> DataFrame:
        """Read the feed's raw rows as delivered."""
        return self._table(FEED_TABLES[feed])

    def feeds(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return dict(zip(feeds, parallel_map(self.spark, self.feed, feeds)))

    def late_rows(self, feed: Feed) -> DataFrame:
        """Read rows that arrived after their month was loaded, including `delivery_id` and `received_at`."""
        return self._table(f"{FEED_TABLES[feed]}_late")

    def branch_lines(self) -> DataFrame:
        """Read the branch offices' financials exports, with one row per CSV line."""
        return self._table(BRANCH_LINES_TABLE)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
