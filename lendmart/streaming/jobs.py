"""Start streaming jobs by name, reading from their feeds' landing directories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendmart.months import MonthRange
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.schemas import CUSTOMER_FEEDS, LEDGER, Feed
from lendmart.sources.csv_files import CsvFiles
from lendmart.streaming.arrivals import StagingArea
from lendmart.streaming.datamart import (
    BronzeStream,
    CorrectionStream,
    DatamartStream,
    FeatureStoreStream,
)
from lendmart.streaming.deliveries import LateDeliveryMonitor
from lendmart.streaming.inputs import (
    read_delivery_stream,
    read_feed_stream,
    read_file_name_stream,
)
from lendmart.streaming.ledger import (
    ArrearsAlertStream,
    DelinquencyTotalsStream,
    LabelStream,
    LoanStatusStream,
)
from lendmart.streaming.outputs import Schedule

LEDGER_STREAMS = {
    "loan_status": LoanStatusStream,
    "delinquency_totals": DelinquencyTotalsStream,
    "arrears_alerts": ArrearsAlertStream,
}

STREAMS = (
    "datamart",
    "bronze",
    "feature_store",
    "labels",
    *LEDGER_STREAMS,
    "corrections",
    "late_deliveries",
)


def start_stream(
    spark: SparkSession,
    name: str,
    feed_sources: Mapping[Feed, CsvFiles | str],
    path: str,
    schedule: Schedule,
    months: MonthRange,
    delivery_sources: Mapping[Feed, str] | None = None,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    intake: str | None = None,
) -> StreamingQuery:
    """Start one of `STREAMS` to incrementally update the table at `path`.

    For 'datamart', 'bronze' and 'corrections', `path` is the datamart root. `feed_sources` are landing
    directories for CSV files with headers, and `delivery_sources` for Parquet files of late rows.

    The stateful ledger streams fail on a malformed file unless an `intake` staging directory is
    given. In that case, a second query parses the files into it and quarantines malformed lines.
    """

    def read_ledger_stream() -> DataFrame:
        if intake is None:
            return read_feed_stream(spark, LEDGER, feed_sources[LEDGER])
        staging_area = StagingArea(spark, intake, LEDGER, months)
        staging_query = staging_area.start(
            feed_streams[LEDGER], Schedule(f"{intake}/checkpoint", schedule.interval)
        )
        if not schedule.interval:
            staging_query.awaitTermination()
        return staging_area.rows()

    mart = Datamart(spark, path)
    feed_streams = {
        feed: read_file_name_stream(spark, source)
        for feed, source in feed_sources.items()
    }
    delivery_streams = {
        feed: read_delivery_stream(spark, feed, source)
        for feed, source in (delivery_sources or {}).items()
    }
    if name == "datamart" and (feed_streams or delivery_streams):
        return DatamartStream(mart, months, definition).start(
            feed_streams, delivery_streams, schedule
        )
    if not delivery_streams:
        if name == "labels" and set(feed_streams) == {LEDGER}:
            return LabelStream(spark, path, months, definition).start(
                read_ledger_stream(), schedule
            )
        if name in LEDGER_STREAMS and set(feed_streams) == {LEDGER}:
            return LEDGER_STREAMS[name](spark, path, months).start(
                read_ledger_stream(), schedule
            )
        if name == "feature_store" and set(feed_streams) == set(CUSTOMER_FEEDS):
            return FeatureStoreStream(spark, path, months).start(feed_streams, schedule)
        if name == "bronze" and len(feed_streams) == 1:
            ((feed, stream_df),) = feed_streams.items()
            return BronzeStream(mart, feed, months).start(stream_df, schedule)
    elif not feed_streams:
        if name == "late_deliveries":
            return LateDeliveryMonitor(spark, path).start(delivery_streams, schedule)
        if name == "corrections" and len(delivery_streams) == 1:
            ((feed, stream_df),) = delivery_streams.items()
            return CorrectionStream(mart, feed, months, definition).start(
                stream_df, schedule
            )
    input_names = (
        ", ".join(
            [
                *(feed.name for feed in feed_streams),
                *(f"late {feed.name}" for feed in delivery_streams),
            ]
        )
        or "no feed"
    )
    raise ValueError(f"there is no stream {name!r} over {input_names}")
