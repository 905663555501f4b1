"""Streaming versions of the datamart's batch steps. They write the tables that batch runs read.

A feed's input is either a `read_file_name_stream` or a stream of string-typed rows from any other source.
Tables support a single writer, so stop a stream before a batch run overwrites its monthly partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendmart.months import (
    CALENDAR,
    MonthRange,
    Months,
    is_in_range,
    get_expected_months,
)
from lendmart.operators.conform import conform_to_schema
from lendmart.plans import corrections, increments, silver
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.runtime import (
    parallel_map,
    create_local_dataframe,
    materialize,
    run_in_parallel,
)
from lendmart.schemas import CUSTOMER_FEEDS, FEEDS, LEDGER, SNAPSHOT_DATE, Feed
from lendmart.sources.buckets import BucketedTable
from lendmart.sources.files import read_text_file, write_text_file
from lendmart.sources.snapshots import SnapshotTable
from lendmart.streaming.arrivals import FeedBatch, MicroBatch, for_each_batch
from lendmart.streaming.outputs import Schedule


@dataclass(frozen=True)
class BronzeStream:
    """Appends a feed's rows to their monthly bronze partition on arrival, so late rows need no backfill."""

    mart: Datamart
    feed: Feed
    months: MonthRange = CALENDAR

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        def append_batch(batch: MicroBatch) -> None:
            table = self.mart.bronze(self.feed)
            for feed_batch in batch.arrivals:
                table.append(feed_batch.rows, batch.query_id, batch.number)
            table.add_empty(
                _empty_feed_df(self.mart.spark, self.feed),
                get_expected_months(self.months, _list_stored_months(table)),
            )

        return for_each_batch(
            self.mart, {self.feed: stream_df}, {}, self.months, schedule, append_batch
        )

    def read(self) -> DataFrame:
        return self.mart.bronze(self.feed).read()


@dataclass(frozen=True)
class DatamartStream:
    """Incrementally updates all ten tables as feed files and late deliveries arrive, in any order.

    Each micro-batch appends its rows exactly once to the bronze and deliveries tables, then updates
    silver and gold for the affected keys only. When a batch is replayed after a failure, any silver
    table it had not finished has the batch's months rebuilt from bronze, which repairs partial writes.
    """

    mart: Datamart
    months: MonthRange = CALENDAR
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION

    def start(
        self,
        feed_streams: Mapping[Feed, DataFrame],
        delivery_streams: Mapping[Feed, DataFrame],
        schedule: Schedule,
    ) -> StreamingQuery:
        return for_each_batch(
            self.mart,
            feed_streams,
            delivery_streams,
            self.months,
            schedule,
            self._apply,
        )

    def read(self) -> DataFrame:
        """Return the row, null cell and default counts per table and month."""
        return self.mart.inventory(
            get_expected_months(self.months, _list_stored_months(self.mart.label_store))
        )

    def _apply(self, batch: MicroBatch) -> None:
        mart = self.mart

        def append_feed_batch(feed_batch: FeedBatch) -> bool:
            table = (
                mart.deliveries(feed_batch.feed)
                if feed_batch.is_late
                else mart.bronze(feed_batch.feed)
            )
            return table.append(feed_batch.rows, batch.query_id, batch.number)

        is_replay = not all(parallel_map(mart.spark, append_feed_batch, batch.arrivals))
        expected_months = get_expected_months(self.months, batch.months())
        parallel_map(
            mart.spark,
            lambda feed: self._update_silver(feed, batch, expected_months, is_replay),
            FEEDS,
        )
        run_in_parallel(
            mart.spark,
            lambda: increments.update_labels(
                mart,
                *_get_changed_keys_and_months(
                    mart.label_store, [LEDGER], batch, expected_months
                ),
                self.definition,
            ),
            lambda: increments.update_features(
                mart,
                *_get_changed_keys_and_months(
                    mart.feature_store, CUSTOMER_FEEDS, batch, expected_months
                ),
            ),
        )

    def _update_silver(
        self, feed: Feed, batch: MicroBatch, expected_months: Months, is_replay: bool
    ) -> None:
        mart = self.mart
        affected_months = batch.months([feed])
        mart.bronze(feed).add_empty(_empty_feed_df(mart.spark, feed), expected_months)
        commit_marker_path = f"{mart.root}/_runs/{batch.query_id}/silver.{feed.name}"
        is_committed = is_replay and read_text_file(
            mart.spark, commit_marker_path
        ) == str(batch.number)
        stale_months = (
            affected_months
            if is_replay and not is_committed
            else mart.outdated_months(feed, affected_months)
        )
        if rebuild_months := sorted(
            {*stale_months, *mart.silver(feed).absent(expected_months)}
        ):
            mart.refine(feed, rebuild_months)
        for feed_batch in () if is_committed else batch.of([feed]):
            months = increments.exclude_months(feed_batch.months, rebuild_months)
            if months and feed_batch.is_late:
                late_df = feed_batch.rows.filter(is_in_range(SNAPSHOT_DATE, months))
                changes_df = materialize(
                    silver.get_latest_changes(feed, late_df, mart.rules.current()),
                    "changes",
                )
                increments.correct_silver(mart, feed, changes_df, months)
            elif months:
                increments.extend_silver(mart, feed, feed_batch.rows, months)
        write_text_file(mart.spark, commit_marker_path, str(batch.number))


@dataclass(frozen=True)
class FeatureStoreStream:
    """Incrementally updates a feature store from three feeds that arrive independently and out of order.

    A stream-stream outer join would miss matches that arrive after the watermark, and could not retract
    a row already emitted with nulls. Instead, each micro-batch appends its cleaned rows to the silver
    tables of a datamart at `path`, and only the affected customers' buckets are read and joined again.
    """

    spark: SparkSession
    path: str
    months: MonthRange = CALENDAR

    def start(
        self, feed_streams: Mapping[Feed, DataFrame], schedule: Schedule
    ) -> StreamingQuery:
        mart = Datamart(self.spark, self.path)

        def process_batch(batch: MicroBatch) -> None:
            rules = mart.rules.current()
            expected_months = get_expected_months(self.months, batch.months())

            def append_to_silver(feed: Feed) -> None:
                table = mart.silver(feed)
                for feed_batch in batch.of([feed]):
                    table.append(
                        silver.clean_feed(feed, feed_batch.rows, rules),
                        batch.query_id,
                        batch.number,
                    )
                if table.absent(expected_months):
                    table.add_empty(
                        silver.clean_feed(feed, _empty_feed_df(self.spark, feed)),
                        expected_months,
                    )

            parallel_map(self.spark, append_to_silver, CUSTOMER_FEEDS)
            increments.update_features(
                mart,
                *_get_changed_keys_and_months(
                    mart.feature_store, CUSTOMER_FEEDS, batch, expected_months
                ),
            )

        return for_each_batch(
            mart, feed_streams, {}, self.months, schedule, process_batch
        )

    def read(self) -> DataFrame:
        return Datamart(self.spark, self.path).feature_store.read()


@dataclass(frozen=True)
class CorrectionStream:
    """Merges each micro-batch of a feed's late deliveries into its silver table and refreshes its gold store.

    The table tracks which delivery produced each row, so a replayed or older delivery is a no-op.
    """

    mart: Datamart
    feed: Feed
    months: MonthRange = CALENDAR
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION

    def start(self, deliveries_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            corrections.refresh_gold(
                self.mart, self.feed, batch_df, self.months, self.definition
            )

        return schedule.for_each_batch(deliveries_df, "append", process_batch)

    def read(self) -> DataFrame:
        return corrections.with_delivery_id(self.mart.silver(self.feed).read())


def _get_changed_keys_and_months(
    store: BucketedTable,
    feeds: Sequence[Feed],
    batch: MicroBatch,
    expected_months: Months,
) -> tuple[DataFrame, list[date]]:
    """Return the batch's keys and months for `feeds`, adding any expected months missing from the store."""
    empty_df = create_local_dataframe(
        store.spark, [], f"{store.key} string, {SNAPSHOT_DATE} date"
    )
    keys_df = reduce(
        DataFrame.union,
        (feed_batch.rows.select(*empty_df.columns) for feed_batch in batch.of(feeds)),
        empty_df,
    )
    return conform_to_schema(keys_df, {store.key: "string"}), sorted(
        {*batch.months(feeds), *store.absent(expected_months)}
    )


def _empty_feed_df(spark: SparkSession, feed: Feed) -> DataFrame:
    return create_local_dataframe(
        spark, [], ", ".join(f"{name} string" for name in feed.declared)
    )


def _list_stored_months(table: SnapshotTable) -> list[date]:
    return [date.fromisoformat(month) for month in table.snapshots()]
