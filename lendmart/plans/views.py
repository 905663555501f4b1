"""Input tables for reports and models, exposed as lazy DataFrames over a range of months."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lendmart.months import CALENDAR, Months
from lendmart.operators.conform import select_snapshots
from lendmart.plans import gold, silver, training, validated, validation
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.runtime import parallel_map, materialize, run_in_parallel
from lendmart.schemas import (
    CUSTOMER_FEEDS,
    FEATURES,
    FEEDS,
    LEDGER,
    LOAN_KEY,
    MERGE_COLUMNS,
    NUMERIC_FEATURES,
    SNAPSHOT_DATE,
    Feed,
)
from lendmart.sources.archive import Archive
from lendmart.sources.files import exists
from lendmart.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class DerivedViews:
    """Derives the gold and validated tables from silver, whether backed by a datamart or an archive."""

    spark: SparkSession
    months: Months
    silver: Callable[[Feed], DataFrame]
    gold_features: SnapshotTable | None = None
    mart: Datamart | None = None
    stored_features: DataFrame | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, months: Months = CALENDAR
    ) -> DerivedViews:
        """Create views over `data_dir`, which is either a datamart root or an archive of raw feeds."""
        if exists(spark, f"{data_dir}/silver"):
            return cls.of_datamart(Datamart(spark, data_dir), months)
        return cls.of_archive(spark, data_dir, months)

    @classmethod
    def of_datamart(cls, mart: Datamart, months: Months = CALENDAR) -> DerivedViews:
        """Create views over the stored tables, including any late-arriving rows merged into them."""
        feature_table = (
            mart.feature_store if exists(mart.spark, mart.feature_store.path) else None
        )

        def read_silver(feed: Feed) -> DataFrame:
            return mart.silver(feed).read(months).drop(*MERGE_COLUMNS)

        return cls(mart.spark, months, read_silver, feature_table, mart)

    @classmethod
    def of_archive(
        cls, spark: SparkSession, data_dir: str, months: Months = CALENDAR
    ) -> DerivedViews:
        """Create views over archived raw feeds, cleaning them on the fly; no datamart is needed."""
        archive = Archive(spark, data_dir)
        return cls(
            spark,
            months,
            lambda feed: silver.clean_feed(
                feed, select_snapshots(archive.feed(feed), months)
            ),
        )

    def silver_tables(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return dict(zip(feeds, parallel_map(self.spark, self.silver, feeds)))

    def customer_tables(self) -> list[DataFrame]:
        """Return the silver attributes, financials and clickstream tables."""
        return list(self.silver_tables(CUSTOMER_FEEDS).values())

    def label_store(
        self, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
    ) -> DataFrame:
        return gold.label_store(self.silver(LEDGER), definition)

    def feature_store(self) -> DataFrame:
        """Read the feature store if it exists, otherwise build it by joining the silver tables."""
        if self.gold_features:
            return self.gold_features.read(self.months).drop(*MERGE_COLUMNS)
        return gold.feature_store(*self.customer_tables())

    def numeric_features(self) -> DataFrame:
        """Return the snapshot date and numeric features, backed by storage for multi-pass statistics."""
        numeric_df = self.feature_store().selectExpr(SNAPSHOT_DATE, *NUMERIC_FEATURES)
        return (
            numeric_df
            if self.gold_features
            else materialize(numeric_df, "numeric-features")
        )

    def validated_ledger(self) -> DataFrame:
        if self.mart:
            return validated.get_validated_ledger_store(self.mart).read(self.months)
        return validation.validated_ledger(self.silver(LEDGER))

    def validated_features(self) -> DataFrame:
        if self.stored_features is not None:
            return self.stored_features
        if self.mart:
            return validated.feature_store(self.mart).read(self.months)
        return validation.validated_features(*self.customer_tables())

    def with_stored_features(self) -> DerivedViews:
        """Return a copy with the validated features materialized, for jobs that read them more than once."""
        return replace(
            self,
            stored_features=materialize(
                self.validated_features(), "validated-features"
            ),
        )

    def labels_with_features(
        self, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
    ) -> DataFrame:
        """Join the validated ledger's labels to customer features as of the loan start date."""
        ledger, features = run_in_parallel(
            self.spark, lambda: self.silver(LEDGER), self.validated_features
        )
        return training.labels_with_features(ledger, features, definition)

    def training_rows(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Return the labels that have features, materialized because model fitting scans them repeatedly."""
        matched_df = self.labels_with_features().filter("feature_date IS NOT NULL")
        return materialize(
            matched_df.selectExpr(*LOAN_KEY, "label", *features), "training-rows"
        )
