"""Tests that each stream converges to the batch result despite out-of-order data and micro-batch replay."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart.definitions import definition
from lendmart.months import MonthsFrom, generate_month_starts
from lendmart.plans.datamart import Datamart
from lendmart.schemas import CUSTOMER_FEEDS, FINANCIALS, LEDGER
from lendmart.sources.archive import Archive
from lendmart.sources.csv_files import CsvFiles, write_csv
from lendmart.streaming.datamart import BronzeStream, FeatureStoreStream
from lendmart.streaming.deliveries import LateDeliveryMonitor
from lendmart.streaming.inputs import read_delivery_stream, read_feed_stream
from lendmart.streaming.jobs import start_stream
from lendmart.streaming.ledger import ArrearsAlertStream, LabelStream, LoanStatusStream
from lendmart.streaming.outputs import Schedule
from tests.support import (
    assert_same_rows,
    make_csv_text,
    day,
    make_raw_df,
    run_sql,
    collect_sorted_tuples,
)


class StreamingJobHarness:
    """Writes files to input directories and runs a streaming job over them, starting a new query each time."""

    def __init__(self, spark, folder: Path, job, late: bool = False):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.late = late
        self.delivered = 0

    def deliver(self, dfs_by_feed) -> None:
        for feed, df in dfs_by_feed.items():
            path = str(self.folder / "inbox" / feed.name / str(self.delivered))
            df.write.parquet(path) if self.late else write_csv(df, path)
        self.delivered += 1
        self._run(dfs_by_feed)

    def deliver_in_parts(self, dfs_by_feed) -> None:
        """Deliver the data in three batches, simulating a crash after the second is written but before it commits."""
        for part in range(3):
            self.deliver(
                {
                    feed: df.filter(f"_metadata.row_index % 3 = {part}")
                    for feed, df in dfs_by_feed.items()
                }
            )
            if part == 1:
                for commit_file in (self.folder / "checkpoint" / "commits").glob("*1*"):
                    commit_file.unlink()
                self._run(dfs_by_feed)

    def _run(self, feeds) -> None:
        input_paths = {
            feed: str(self.folder / "inbox" / feed.name / "*") for feed in feeds
        }
        streams = {
            feed: (
                read_delivery_stream(self.spark, feed, input_path)
                if self.late
                else read_feed_stream(
                    self.spark, feed, CsvFiles(input_path, multiline=True)
                )
            )
            for feed, input_path in input_paths.items()
        }
        job_input = streams if len(streams) > 1 else streams[LEDGER]
        self.job.start(
            job_input, Schedule(str(self.folder / "checkpoint"))
        ).awaitTermination()


def test_feature_store_stream_matches_batch_result(spark, odd_archive, tmp_path):
    job = FeatureStoreStream(spark, str(tmp_path / "table"))
    StreamingJobHarness(spark, tmp_path, job).deliver_in_parts(
        Archive(spark, odd_archive).feeds(CUSTOMER_FEEDS)
    )
    assert_same_rows(job.read(), run_sql(definition("gold_feature_store"), odd_archive))


def test_late_delivery_monitor_matches_batch_result(spark, odd_archive, tmp_path):
    job = LateDeliveryMonitor(spark, str(tmp_path / "table"))
    dfs_by_feed = {
        feed: Archive(spark, odd_archive).late_rows(feed)
        for feed in (LEDGER, FINANCIALS)
    }
    StreamingJobHarness(spark, tmp_path, job, late=True).deliver_in_parts(dfs_by_feed)
    assert_same_rows(
        job.read(), run_sql(definition("late_deliveries_per_day"), odd_archive)
    )


def test_alert_is_emitted_once_in_first_batch_that_meets_its_condition(spark, tmp_path):
    job = ArrearsAlertStream(spark, str(tmp_path / "table"))
    harness = StreamingJobHarness(spark, tmp_path, job)
    for months in ([1, 2, 4, 5], [], [3], [3, 4, 6]):
        rows = [
            {"loan_id": "L", "overdue_amt": 1, "snapshot_date": f"2023-{month}-01"}
            for month in months
        ]
        harness.deliver({LEDGER: make_raw_df(spark, LEDGER, rows)})
    alerts_df = job.log.read().select(
        F.month("snapshot_date"), "since_date", "batch_id"
    )
    assert collect_sorted_tuples(alerts_df) == [
        (3, day("2023-01-01"), 2),
        (4, day("2023-02-01"), 2),
        (5, day("2023-03-01"), 2),
        (6, day("2023-04-01"), 3),
    ]


def test_micro_batch_rewrites_only_affected_buckets(spark, tmp_path):
    job = LoanStatusStream(spark, str(tmp_path / "table"), buckets=4)
    harness = StreamingJobHarness(spark, tmp_path, job)
    harness.deliver(
        {
            LEDGER: make_raw_df(
                spark,
                LEDGER,
                [{"loan_id": n, "snapshot_date": "2023"} for n in range(40)],
            )
        }
    )
    files_before = set(job.read().inputFiles())
    harness.deliver(
        {LEDGER: make_raw_df(spark, LEDGER, [{"loan_id": 7, "snapshot_date": "2024"}])}
    )
    assert (len(files_before), len(files_before & set(job.read().inputFiles()))) == (
        4,
        3,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(job.path).groupBy("months_seen").count()
    ) == [(1, 39), (2, 1)]


def test_strict_stream_fails_until_malformed_file_is_fixed(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path / "mart"))
    csv_path = tmp_path / "inbox" / "a.csv"
    csv_path.parent.mkdir()
    header = ",".join(LEDGER.declared)
    row = f"L{',' * 10}2025-02-01"

    def run_stream(csv_text):
        csv_path.write_text(csv_text)
        schedule = Schedule(str(tmp_path / "checkpoint"))
        months = MonthsFrom(day("2024-12-15"))
        stream_df = read_feed_stream(spark, LEDGER, str(csv_path.parent))
        BronzeStream(mart, LEDGER, months).start(stream_df, schedule).awaitTermination()

    with pytest.raises(Exception, match="malformed record in .*a.csv"):
        run_stream(f'{header}\n"{row}\n')
    with pytest.raises(Exception, match="unexpected header in .*a.csv"):
        run_stream(f"{header.replace('tenure', 'term')}\n{row}\n")
    run_stream(f"{header.upper()}\r\n{row}\n")
    bronze_df = mart.bronze(LEDGER).read(
        generate_month_starts("2024-12-01", "2025-02-01")
    )
    assert collect_sorted_tuples(bronze_df, "loan_id", "snapshot_date") == [
        ("L", day("2025-02-01"))
    ]


def test_file_streams_ingest_and_quarantine_same_rows_as_batch_run(spark, tmp_path):
    row = {"loan_id": "L", "installment_num": 6, "snapshot_date": "2025-02-01"}
    columns = list(LEDGER.declared)
    # Deliberately corrupted for the test.
    files = {
        "a [1] 100%.csv": make_csv_text(columns, [row]) + '"unclosed\n',
        "reordered.csv": make_csv_text(
            ["branch", *columns[::-1]], [{**row, "loan_id": "M", "branch": "007"}]
        ),
        "lacking.csv": make_csv_text(columns[1:], [row]),
    }
    input_dir = tmp_path / "inbox"
    months = [day("2025-02-01")]
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_text(text)
    batch_mart, stream_mart, intake_mart = (
        Datamart(spark, str(tmp_path / name)) for name in ("batch", "bronze", "intake")
    )
    batch_mart.land(LEDGER, str(input_dir), months)
    for name in ("bronze", "labels"):
        stream_args = (
            {LEDGER: str(input_dir)},
            str(tmp_path / name),
            Schedule(str(tmp_path / f"{name}-progress")),
        )
        start_stream(
            spark, name, *stream_args, months, intake=intake_mart.root
        ).awaitTermination()

    assert_same_rows(
        stream_mart.bronze(LEDGER).read(), batch_mart.bronze(LEDGER).read()
    )
    assert collect_sorted_tuples(
        LabelStream(spark, str(tmp_path / "labels")).read(), "loan_id"
    ) == [("L",), ("M",)]
    for mart in (batch_mart, stream_mart, intake_mart):
        quarantined_rows = collect_sorted_tuples(
            mart.quarantine(LEDGER).read(), "file_name", "outcome"
        )
        assert quarantined_rows == [
            ("a [1] 100%.csv", "malformed"),
            ("lacking.csv", "rejected_file"),
        ]
