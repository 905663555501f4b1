"""Streaming jobs over the loan ledger. Each consumes the raw rows from `inputs.read_feed_stream`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.functions.delinquency import LATE_DPD, dpd_bucket
from lendmart.months import CALENDAR, MonthRange, is_in_range, get_expected_months
from lendmart.operators.conform import select_snapshots
from lendmart.plans.corrections import collect_snapshot_dates
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition, label_store
from lendmart.plans.silver import clean_loans
from lendmart.runtime import materialize, temporary_intermediates
from lendmart.schemas import LABEL_COLUMNS, LEDGER, LOAN_KEY, SNAPSHOT_DATE
from lendmart.sources.buckets import BUCKET_BYTES, BucketedTable
from lendmart.sources.published import CURRENT, EDITION, publish, read_published
from lendmart.sources.snapshots import SnapshotTable
from lendmart.streaming.outputs import BatchLog, Schedule
from lendmart.streaming.state import deduplicate_stream

LOAN_STATUS_COLUMNS = ("mob", "dpd", "balance")


@dataclass(frozen=True)
class LedgerStream:
    """Base class for jobs that incrementally update the table at `path` for the given months."""

    spark: SparkSession
    path: str
    months: MonthRange = CALENDAR

    def cleaned(self, ledger_df: DataFrame) -> DataFrame:
        return clean_loans(select_snapshots(ledger_df, self.months))


@dataclass(frozen=True)
class LabelStream(LedgerStream):
    """Publishes each distinct label exactly once, no matter how often or how late the source resends it."""

    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION

    def start(self, ledger_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        labels_df = deduplicate_stream(
            label_store(self.cleaned(ledger_df), self.definition)
        )

        def append_batch(new_labels_df: DataFrame, batch_id: int) -> None:
            with temporary_intermediates(self.spark):
                # Materialize even if the batch is already in the table: Spark must execute it to update the state store.
                new_labels_df = materialize(new_labels_df, "labels", self.spark)
                self._table.append(
                    new_labels_df, schedule.query_id(self.spark), batch_id
                )
                self._table.add_empty(
                    new_labels_df,
                    get_expected_months(
                        self.months, collect_snapshot_dates(new_labels_df)
                    ),
                )

        return schedule.for_each_batch(labels_df, "append", append_batch)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, LABEL_COLUMNS)


@dataclass(frozen=True)
class LoanStatusStream(LedgerStream):
    """Tracks each loan's latest status and worst delinquency to date.

    Every aggregate is a maximum or a set of months, so arrival order and duplicates have no effect, and
    a late row for an older month never overwrites the latest status. The table has one row per loan and
    is bucketed by loan ID, with `buckets` as the minimum count and more added as it grows. A micro-batch
    therefore rewrites at most about `bucket_bytes` per changed loan, regardless of table size.
    """

    buckets: int = 1
    bucket_bytes: int = BUCKET_BYTES

    def start(self, ledger_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        status_df = (
            self.cleaned(ledger_df)
            .filter("loan_id IS NOT NULL")
            .groupBy("loan_id")
            .agg(
                F.expr("max(snapshot_date) AS last_date"),
                # Nulls sort first, so this picks the highest non-null value on the latest date.
                *(
                    F.expr(f"max(struct(snapshot_date, {name})).{name} AS {name}")
                    for name in LOAN_STATUS_COLUMNS
                ),
                F.expr("max(dpd) AS worst_dpd"),
                F.expr("size(collect_set(snapshot_date)) AS months_seen"),
                F.expr(
                    f"size(collect_set(IF(dpd >= {LATE_DPD}, snapshot_date, NULL))) AS late_months"
                ),
            )
        )
        return schedule.for_each_batch(
            status_df.withColumn(EDITION, F.lit(CURRENT)), "update", self._apply_batch
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(EDITION)

    def _apply_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        table = self._table
        with temporary_intermediates(self.spark):
            updates_df = materialize(updates_df, "status", self.spark)
            if not batch_id:
                table.replace(updates_df, [CURRENT])
            elif not updates_df.isEmpty():
                affected_buckets = table.parts_of(updates_df, [CURRENT])
                unchanged_df = table.read_parts(affected_buckets).join(
                    updates_df, "loan_id", "left_anti"
                )
                table.replace_parts(
                    updates_df.unionByName(unchanged_df), affected_buckets
                )

    @property
    def _table(self) -> BucketedTable:
        bucket_options = {
            "min_buckets": self.buckets,
            "bucket_bytes": self.bucket_bytes,
        }
        return BucketedTable(
            self.spark, self.path, partition=EDITION, key="loan_id", **bucket_options
        )


@dataclass(frozen=True)
class DelinquencyTotalsStream(LedgerStream):
    """Maintains running totals per month and days-past-due bucket, counting duplicate rows once.

    Conflicting rows for the same key are each counted. Every micro-batch logs the subtotals of its
    new rows, and the published totals are the sum of that log.
    """

    SCHEMA = "snapshot_date date, bucket string, row_count bigint, balance double, overdue_amt double"

    def start(self, ledger_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        deduplicated_df = deduplicate_stream(
            self.cleaned(ledger_df).select(*LEDGER.declared, "dpd")
        )
        return schedule.for_each_batch(deduplicated_df, "append", self._add_batch)

    def read(self) -> DataFrame:
        return read_published(self.spark, f"{self.path}/totals")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_totals(df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("row_count", "balance", "overdue_amt")
            )
            return df.groupBy(SNAPSHOT_DATE, "bucket").agg(*sum_exprs)

        increment_log = BatchLog(self.spark, f"{self.path}/increments", self.SCHEMA)
        increment_log.append(
            aggregate_totals(
                batch_df.withColumns({"bucket": dpd_bucket(), "row_count": F.lit(1)})
            ),
            batch_id,
        )
        publish(aggregate_totals(increment_log.read()), f"{self.path}/totals")


@dataclass(frozen=True)
class ArrearsAlertStream(LedgerStream):
    """Emits one alert for each month that completes `run_months` consecutive months in arrears for a loan.

    Each month in arrears counts towards the windows ending in that month and the following ones. An
    alert is appended in the micro-batch that completes its window, regardless of arrival order. New
    alerts are deduplicated against the stored ones.
    """

    run_months: int = 3

    def start(self, ledger_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        arrears_windows_df = (
            self.cleaned(ledger_df)
            .filter("loan_id IS NOT NULL AND overdue_amt > 0")
            .selectExpr(
                *LOAN_KEY,
                f"explode(sequence(0, {self.run_months - 1})) AS months_before",
            )
            .withColumn(SNAPSHOT_DATE, F.add_months(SNAPSHOT_DATE, "months_before"))
            .filter(is_in_range(SNAPSHOT_DATE, self.months))
        )
        month_conditions = (
            f"bool_or(months_before = {offset})" for offset in range(self.run_months)
        )
        complete_windows_df = (
            arrears_windows_df.groupBy(*LOAN_KEY)
            .agg(F.expr(f"{' AND '.join(month_conditions)} AS complete"))
            .filter("complete")
        )
        alerts_df = complete_windows_df.select(
            *LOAN_KEY,
            F.add_months(SNAPSHOT_DATE, 1 - self.run_months).alias("since_date"),
        )
        return schedule.for_each_batch(alerts_df, "update", self._raise_new)

    def _raise_new(self, alerts_df: DataFrame, batch_id: int) -> None:
        with temporary_intermediates(self.spark):
            if batch_id:
                previous_alerts_df = self.log.read().filter(
                    F.col("batch_id") < batch_id
                )
                alerts_df = materialize(alerts_df, "alerts", self.spark).join(
                    previous_alerts_df, list(LOAN_KEY), "left_anti"
                )
            self.log.append(alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self.log.read().drop("batch_id")

    @property
    def log(self) -> BatchLog:
        """The alert log, partitioned by batch ID so consumers can read it incrementally."""
        return BatchLog(
            self.spark, self.path, "loan_id string, snapshot_date date, since_date date"
        )
