"""Split streaming micro-batches by feed. Incoming files are parsed the same way as in batch runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.months import CALENDAR, MonthRange, Months
from lendmart.operators.conform import select_snapshots
from lendmart.plans.corrections import collect_snapshot_dates
from lendmart.plans.datamart import Datamart
from lendmart.plans.landing import Quarantine
from lendmart.runtime import parallel_map, materialize, temporary_intermediates
from lendmart.schemas import SNAPSHOT_DATE, Feed
from lendmart.sources.csv_files import CsvReader
from lendmart.sources.files import escape_glob, write_text_file
from lendmart.sources.raw_files import read_headers
from lendmart.sources.snapshots import SnapshotTable
from lendmart.streaming.inputs import FILE_COLUMNS, create_stream_reader
from lendmart.streaming.outputs import Schedule


@dataclass(frozen=True)
class FeedBatch:
    """One feed's regular or late-arriving rows in a micro-batch, and their snapshot months."""

    feed: Feed
    is_late: bool
    rows: DataFrame
    months: Months


@dataclass(frozen=True)
class MicroBatch:
    """The non-empty feed batches of a micro-batch, regular ones before late ones. Erased customers are excluded."""

    query_id: str
    number: int
    arrivals: Sequence[FeedBatch]

    def of(self, feeds: Sequence[Feed] | None) -> list[FeedBatch]:
        return [
            feed_batch
            for feed_batch in self.arrivals
            if feeds is None or feed_batch.feed in feeds
        ]

    def months(self, feeds: Sequence[Feed] | None = None) -> list[date]:
        return sorted(
            {month for feed_batch in self.of(feeds) for month in feed_batch.months}
        )


def for_each_batch(
    mart: Datamart,
    feed_streams: Mapping[Feed, DataFrame],
    late_streams: Mapping[Feed, DataFrame],
    months: MonthRange,
    schedule: Schedule,
    batch_handler: Callable[[MicroBatch], object],
) -> StreamingQuery:
    """Run the streams as a single query. Invalid lines in incoming files go to the datamart's quarantine."""
    spark = mart.spark
    inputs = [
        (feed, is_late, streams[feed])
        for is_late, streams in ((False, feed_streams), (True, late_streams))
        for feed in sorted(streams, key=lambda feed: feed.name)
    ]

    def tag_stream(input_id: int, stream: DataFrame) -> DataFrame:
        if tuple(stream.columns) == FILE_COLUMNS:
            return stream.selectExpr(
                f"{input_id} AS input", "_arrived_file AS part", "_multiline"
            )
        metadata_exprs = (
            f"{input_id} AS input",
            f"string({SNAPSHOT_DATE}) AS part",
            "boolean(NULL) AS _multiline",
        )
        return select_snapshots(stream, months).selectExpr(
            *metadata_exprs, f"struct(*) AS row_{input_id}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = schedule.query_id(spark)
        parts = defaultdict(list)
        multiline = {}

        def build_feed_batch(input_id: int) -> FeedBatch:
            feed, is_late, _ = inputs[input_id]
            if multiline[input_id] is None:
                df = mart.erasures.skip(
                    materialized_df.filter(F.col("input") == input_id).select(
                        f"row_{input_id}.*"
                    )
                )
                return FeedBatch(
                    feed, is_late, df, sorted(map(date.fromisoformat, parts[input_id]))
                )
            files = read_headers(spark, [escape_glob(path) for path in parts[input_id]])
            reader = CsvReader(
                spark,
                files,
                tuple(feed.declared) or (SNAPSHOT_DATE,),
                multiline[input_id],
            )
            df = Quarantine(mart.quarantine(feed), mart.erasures).sift(
                reader, months, f"batch_{query_id}_{batch_id}"
            )
            return FeedBatch(feed, is_late, df, collect_snapshot_dates(df))

        with temporary_intermediates(spark):
            materialized_df = materialize(batch_df, "batch", spark)
            # Collects only one row per file or per month for each input in the batch.
            for input_id, part, is_multiline in (
                materialized_df.select("input", "part", "_multiline")
                .distinct()
                .collect()
            ):
                parts[input_id].append(part)
                multiline[input_id] = is_multiline
            batch_handler(
                MicroBatch(
                    query_id,
                    batch_id,
                    [
                        batch
                        for batch in parallel_map(
                            spark, build_feed_batch, sorted(parts)
                        )
                        if batch.months
                    ],
                )
            )

    streams = (
        tag_stream(input_id, stream) for input_id, (_, _, stream) in enumerate(inputs)
    )
    combined_stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
    return schedule.for_each_batch(combined_stream, "append", process_batch)


@dataclass(frozen=True)
class StagingArea:
    """Parses a feed's incoming files into a staging folder that stateful queries can stream from.

    Otherwise a stateful query must parse within its own plan, where it has no access to file headers and no
    side output. With staging, invalid lines can't fail the query: they go to the folder's `quarantine`.
    """

    spark: SparkSession
    path: str
    feed: Feed
    months: MonthRange = CALENDAR

    def start(self, file_stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        table = SnapshotTable(self.spark, f"{self.path}/rows", partition="batch")

        def stage_batch(batch: MicroBatch) -> None:
            for feed_batch in batch.arrivals:
                df = feed_batch.rows.select(
                    *self.feed.declared, F.lit(batch.number).alias("batch")
                )
                table.append(df, batch.query_id, batch.number, compact=False)

        # A file stream can only be started on a folder that already exists.
        write_text_file(self.spark, f"{table.path}/_started", "")
        return for_each_batch(
            Datamart(self.spark, self.path),
            {self.feed: file_stream},
            {},
            self.months,
            schedule,
            stage_batch,
        )

    def rows(self) -> DataFrame:
        """Return a stream of the valid rows, each delivered exactly once."""
        column_types = dict.fromkeys(self.feed.declared, "string") | {
            SNAPSHOT_DATE: "date"
        }
        return create_stream_reader(self.spark, column_types).parquet(
            f"{self.path}/rows", recursiveFileLookup=True
        )
