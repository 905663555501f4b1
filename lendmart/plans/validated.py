"""Materialize a datamart's validated tables so that reports and models need not recompute them.

    <root>/validated/<name>/valid/snapshot_date=<day>/
    <root>/validated/<name>/quarantine/snapshot_date=<day>/

A month's validated rows depend only on that month's silver data, and every write gives silver files
new names. A manifest therefore records a hash of the source file names for each stored month. Once
a load, merge, stream or purge changes them, the month is stale and readers recompute it from silver
until the next refresh.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendmart.months import Months
from lendmart.plans import validation
from lendmart.plans.datamart import Datamart
from lendmart.runtime import parallel_map
from lendmart.schemas import (
    CUSTOMER_FEEDS,
    FEATURE_STORE_COLUMNS,
    LEDGER,
    MERGE_COLUMNS,
    Feed,
)
from lendmart.sources.files import read_text_file, write_text_file
from lendmart.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class ValidatedStore:
    """A materialized validated table and its quarantine.

    `derive` computes the valid rows from the silver tables of `feeds`; `split` also returns the
    quarantined rows.
    """

    mart: Datamart
    name: str
    columns: Sequence[str]
    feeds: Sequence[Feed]
    derive: Callable[..., DataFrame]
    split: Callable[..., validation.ValidationResult]

    @property
    def valid(self) -> SnapshotTable:
        return SnapshotTable(self.mart.spark, f"{self._folder}/valid", self.columns)

    @property
    def quarantine(self) -> SnapshotTable:
        return SnapshotTable(
            self.mart.spark, f"{self._folder}/quarantine", self.columns
        )

    def refresh(self, months: Months) -> list[date]:
        """Rebuild any of `months` that are missing or stale, and return the rebuilt months.

        The manifest is written last, so an interrupted refresh can be completed by rerunning it.
        """
        manifest = self._noted()
        versions = {month: self._version(month) for month in months}
        stale_months = [
            month for month in months if manifest.get(str(month)) != versions[month]
        ]
        if stale_months:
            self.split(*self._silver(stale_months)).store(self._folder, stale_months)
            manifest |= {str(month): versions[month] for month in stale_months}
            write_text_file(
                self.mart.spark, self._note_path, json.dumps(manifest, indent=1)
            )
        return stale_months

    def read(self, months: Months) -> DataFrame:
        """Return the valid rows, reading fresh months from storage and recomputing the rest from silver."""
        manifest = self._noted()
        fresh_months = [
            month
            for month in months
            if str(month) in manifest and manifest[str(month)] == self._version(month)
        ]
        stale_months = [month for month in months if month not in fresh_months]
        if fresh_months and not stale_months:
            return self.valid.read(fresh_months)
        derived_df = self.derive(*self._silver(stale_months))
        return (
            derived_df.unionByName(
                self.valid.read(fresh_months), allowMissingColumns=True
            )
            if fresh_months
            else derived_df
        )

    @property
    def _folder(self) -> str:
        return f"{self.mart.root}/validated/{self.name}"

    @property
    def _note_path(self) -> str:
        return f"{self._folder}/_made_from.json"

    def _noted(self) -> dict[str, str]:
        return json.loads(read_text_file(self.mart.spark, self._note_path) or "{}")

    def _version(self, month: date) -> str:
        files = [self.mart.silver(feed).files([month]) for feed in self.feeds]
        return hashlib.sha256(json.dumps(files).encode()).hexdigest()

    def _silver(self, months: Months) -> list[DataFrame]:
        tables = parallel_map(
            self.mart.spark,
            lambda feed: self.mart.silver(feed).read(months),
            self.feeds,
        )
        return [table.drop(*MERGE_COLUMNS) for table in tables]


def get_validated_ledger_store(mart: Datamart) -> ValidatedStore:
    validators = validation.validated_ledger, validation.validate_ledger
    return ValidatedStore(
        mart, "ledger", tuple(LEDGER.silver_columns), [LEDGER], *validators
    )


def feature_store(mart: Datamart) -> ValidatedStore:
    validators = validation.validated_features, validation.validate_features
    return ValidatedStore(
        mart, "features", tuple(FEATURE_STORE_COLUMNS), CUSTOMER_FEEDS, *validators
    )


def get_validated_stores(mart: Datamart) -> list[ValidatedStore]:
    return [get_validated_ledger_store(mart), feature_store(mart)]


def refresh(mart: Datamart, months: Months) -> dict[str, list[date]]:
    """Refresh both validated tables and return the months rebuilt for each."""
    return dict(
        parallel_map(
            mart.spark,
            lambda store: (store.name, store.refresh(months)),
            get_validated_stores(mart),
        )
    )
