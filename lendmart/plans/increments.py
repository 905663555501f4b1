"""Incremental silver and gold updates whose cost scales with the number of changed rows.

New feed rows are appended to silver. A correction rewrites only the bucket containing its key, and
gold is recomputed only for buckets with changed keys. When few keys change, only their rows are
merged and joined, and the rest are copied. A month is fully rebuilt only if it would otherwise mix
rows built with different settings, e.g. after the cleaning rules or the label definition change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.months import Months, is_in_range
from lendmart.operators.conform import add_missing_columns
from lendmart.operators.upsert import upsert
from lendmart.plans import gold, silver
from lendmart.plans.datamart import Datamart
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.runtime import parallel_map
from lendmart.schemas import (
    CUSTOMER_FEEDS,
    CUSTOMER_KEY,
    LEDGER,
    MERGE_COLUMNS,
    SNAPSHOT_DATE,
    Feed,
)

# Maximum number of changed keys to broadcast, as one hash each. Above this, the affected buckets are shuffled.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class ChangedKeys:
    """Splits rows by membership in a small set of keys, including null keys, without a shuffle.

    Keys are compared by hash. Collisions are harmless: a colliding key is treated as changed in
    every table, so its rows are just recomputed.
    """

    names: Sequence[str]
    hashes: DataFrame

    @classmethod
    def of(cls, changed: DataFrame, key_columns: Sequence[str]) -> ChangedKeys | None:
        """Return the keys of the changed rows, or None if there are too many to broadcast."""
        hashes = changed.select(F.xxhash64(*key_columns).alias("_changed"))
        return (
            cls(key_columns, hashes) if hashes.count() <= MAX_BROADCAST_KEYS else None
        )

    def within(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.hashes), F.xxhash64(*self.names) == F.col("_changed"), how
        )


def extend_silver(
    mart: Datamart, feed: Feed, new_rows: DataFrame, months: Months
) -> None:
    """Clean new bronze rows for the given months and append them to silver. Not idempotent.

    Rows whose key already has a correction are skipped, since the correction supersedes them.
    """
    cleaned = silver.clean_feed(
        feed, new_rows.filter(is_in_range(SNAPSHOT_DATE, months)), mart.rules.current()
    )
    if corrected_months := mart.corrected_months(feed, months):
        corrected_keys = mart.deliveries(feed).read(corrected_months).select(*feed.key)
        cleaned = cleaned.join(corrected_keys, list(feed.key), "left_anti")
    mart.silver(feed).add(cleaned)


def correct_silver(
    mart: Datamart, feed: Feed, changes: DataFrame, months: Months
) -> None:
    """Upsert the output of `silver.get_latest_changes` into silver for the given months. Idempotent."""
    if not months:
        return
    table = mart.silver(feed)
    table.recover()
    table.add_empty(changes, months)
    partitions = table.parts_of(changes, months)
    existing = add_missing_columns(table.read_parts(partitions), MERGE_COLUMNS)
    keys = ChangedKeys.of(changes, feed.key)
    affected, unchanged = (
        (keys.within(existing), keys.outside(existing)) if keys else (existing, None)
    )
    table.replace_parts(
        upsert(affected, changes, feed.key, tuple(MERGE_COLUMNS)), partitions, unchanged
    )


def update_labels(
    mart: Datamart,
    changed: DataFrame,
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> None:
    """Refresh the labels for `months` after the silver ledger changed for the loans and dates in `changed`."""
    store = mart.label_store
    if rebuild_months := store.made_otherwise(mart.label_recipes(months, definition)):
        mart.publish_labels(rebuild_months, definition)
    if incremental_months := exclude_months(months, rebuild_months):
        partitions = store.parts_of(changed, incremental_months)
        store.replace_parts(
            gold.label_store(mart.silver(LEDGER).read_parts(partitions), definition),
            partitions,
        )


def update_features(mart: Datamart, changed: DataFrame, months: Months) -> None:
    """Refresh the features for `months` after silver changed for the customers and dates in `changed`."""
    store = mart.feature_store
    if rebuild_months := store.made_otherwise(mart.feature_recipes(months)):
        mart.publish_features(rebuild_months)
    if incremental_months := exclude_months(months, rebuild_months):
        partitions = store.parts_of(changed, incremental_months)
        tables = parallel_map(
            mart.spark,
            lambda feed: mart.silver(feed).read_parts(partitions),
            CUSTOMER_FEEDS,
        )
        keys = ChangedKeys.of(changed, CUSTOMER_KEY)
        unchanged = None
        if keys and partitions and _has_no_renamed_columns(tables):
            tables, unchanged = [keys.within(table) for table in tables], keys.outside(
                store.read_parts(partitions)
            )
        store.replace_parts(
            gold.feature_store(*tables, mart.frequent_customers(incremental_months)),
            partitions,
            unchanged,
        )


def _has_no_renamed_columns(tables: Sequence[DataFrame]) -> bool:
    """Return True if the feature store renames no columns. Previously stored rows might lack a renamed column."""
    return [table.columns for table in gold.prefix_conflicting_columns(*tables)] == [
        table.columns for table in tables[1:]
    ]


def exclude_months(months: Months, excluded: Months) -> list[date]:
    return sorted(set(months) - set(excluded))
