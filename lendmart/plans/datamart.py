"""The datamart's storage layout and the jobs that populate it.

    <root>/bronze/<feed>/snapshot_date=<day>/    CSV: the feed's raw text
    <root>/silver/<feed>/snapshot_date=<day>/    Parquet: cleaned and typed
    <root>/gold/<store>/snapshot_date=<day>/     Parquet: label_store and feature_store

Each silver or gold month is bucketed by customer or loan. Besides these ten tables, the root holds the
cleaning `rules`, the merged late-arriving rows (`deliveries`), the lines rejected during ingestion
(`quarantine`), the ids of erased customers (`erased`) and the input to the reports (`validated`).

Each step reads its input once for the whole range of months, overwrites exactly those months and
returns the number of rows written to each.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.months import Months, generate_month_starts, parse_date
from lendmart.operators.conform import select_snapshots, add_missing_columns
from lendmart.operators.joins import GROUPED_JOIN_SETTINGS
from lendmart.operators.upsert import upsert
from lendmart.plans import gold, silver
from lendmart.plans.erasures import ErasureRegistry
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.plans.inventory import build_inventory_from_stats, compute_stored_stats
from lendmart.plans.landing import LANDED, BronzeLoader, Quarantine, make_load_name
from lendmart.plans.rules import CleaningRulesStore
from lendmart.runtime import apply_session_defaults, parallel_map, clone_session
from lendmart.schemas import (
    CUSTOMER_FEEDS,
    FEATURE_STORE_COLUMNS,
    FEEDS,
    LABEL_COLUMNS,
    LEDGER,
    MERGE_COLUMNS,
    SNAPSHOT_DATE,
    Feed,
    get_feed,
)
from lendmart.sources.buckets import BUCKET_BYTES, BucketedTable
from lendmart.sources.csv_files import CsvFiles
from lendmart.sources.files import read_text_file, write_text_file
from lendmart.sources.raw_files import FileIndex
from lendmart.sources.snapshots import RowCounts, SnapshotTable

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
LABEL_STORE = "label_store"
FEATURE_STORE = "feature_store"

# Approximate size ratios, used to choose a month's bucket count before it is written.
BRONZE_BYTES_PER_SILVER_BYTE = 3
GZIP_BYTES_PER_SILVER_BYTE = 1
LEDGER_BYTES_PER_LABEL_BYTE = 8

# Without a shuffle, each task writes a file to every bucket of its month. More buckets would make the files too small.
MAX_UNSHUFFLED_BUCKETS = 8

# A feed's source: CSV files with headers, just their path if there are no multiline values, or a DataFrame.
Source = CsvFiles | str | DataFrame
BuildSteps = Mapping[str, Callable[[], RowCounts]]


@dataclass(frozen=True)
class Datamart:
    """The ten tables under one root directory. A correction rewrites about `bucket_bytes` per key and table."""

    spark: SparkSession
    root: str
    bucket_bytes: int = BUCKET_BYTES

    def bronze(self, feed: Feed) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/bronze/{feed.name}", tuple(feed.declared), "csv"
        )

    def silver(self, feed: Feed) -> BucketedTable:
        return self._bucketed(
            f"silver/{feed.name}",
            tuple(feed.silver_columns),
            feed.key[0],
            feed in CUSTOMER_FEEDS,
        )

    @property
    def label_store(self) -> BucketedTable:
        return self._bucketed(f"gold/{LABEL_STORE}", LABEL_COLUMNS, "loan_id")

    @property
    def feature_store(self) -> BucketedTable:
        return self._bucketed(
            f"gold/{FEATURE_STORE}", tuple(FEATURE_STORE_COLUMNS), "customer_id"
        )

    @property
    def rules(self) -> CleaningRulesStore:
        return CleaningRulesStore(self.spark, f"{self.root}/rules")

    def deliveries(self, feed: Feed) -> SnapshotTable:
        """Return the table of the feed's merged late rows, stored raw so that a silver rebuild can reapply them."""
        return SnapshotTable(
            self.spark, f"{self.root}/deliveries/{feed.name}", tuple(feed.declared)
        )

    def quarantine(self, feed: Feed) -> SnapshotTable:
        """Return the table of rejected lines (`file_name`, `outcome`, `raw_line`), partitioned by `load`: a range or batch."""
        return SnapshotTable(
            self.spark, f"{self.root}/quarantine/{feed.name}", partition="load"
        )

    @property
    def erasures(self) -> ErasureRegistry:
        return ErasureRegistry(self.spark, f"{self.root}/erased")

    def land(
        self, feed: Feed, source: Source, months: Months, traced: bool = False
    ) -> RowCounts:
        """Ingest the feed's rows for the given snapshot dates into bronze, without cleaning them.

        Malformed CSV lines, and all lines of files with an invalid header, are quarantined; see
        `BronzeLoader.land`, which also describes `traced`. Erased customers are skipped.
        """
        bronze = self.bronze(feed)
        if isinstance(source, DataFrame):
            return _log_row_counts(
                bronze,
                bronze.replace(
                    self.erasures.skip(select_snapshots(source, months)), months
                ),
            )
        quarantine = Quarantine(self.quarantine(feed), self.erasures)
        files = CsvFiles(source) if isinstance(source, str) else source
        # The dates found in a file depend on the multiline option, so each mode has its own index.
        index = FileIndex(
            self.spark,
            f"{self.root}/_raw_files/{feed.name}{'.multiline' * files.multiline}.json",
        )
        loader = BronzeLoader(
            tuple(feed.declared) or (SNAPSHOT_DATE,), bronze, quarantine, index
        )
        return _log_row_counts(bronze, loader.land(files, months, traced))

    def landed_lines(self, feed: Feed, months: Months) -> DataFrame:
        """Return every line of a `traced` load with its `file_name`, `outcome`, and `raw_line` or parsed values."""
        landed_df = self.bronze(feed).read(months).withColumn("outcome", F.lit(LANDED))
        quarantined_df = (
            self.quarantine(feed).read([make_load_name(months)]).drop("load")
        )
        return quarantined_df.unionByName(landed_df, allowMissingColumns=True)

    def corrected_months(self, feed: Feed, months: Months) -> list[date]:
        """Return the subset of `months` for which late rows have been merged."""
        return sorted(set(months) - set(self.deliveries(feed).absent(months)))

    def cleaned(self, feed: Feed, months: Months, apart: Months = ()) -> DataFrame:
        """Compute the silver rows: clean bronze with the stored rules, then upsert the latest merged delivery per key.

        Undeclared columns may vary between months, but every month must have all declared columns.
        See `SnapshotTable.read` for `apart`.
        """
        rules = self.rules.current()
        df = silver.clean_feed(
            feed, self.bronze(feed).read(months, feed.declared, apart), rules
        )
        if corrected_months := self.corrected_months(feed, months):
            changes = silver.get_latest_changes(
                feed, self.deliveries(feed).read(corrected_months), rules
            )
            return upsert(
                add_missing_columns(df, MERGE_COLUMNS),
                changes,
                feed.key,
                tuple(MERGE_COLUMNS),
            )
        return df

    def refine(self, feed: Feed, months: Months) -> RowCounts:
        """Write the `cleaned` rows for the given months to silver.

        Without deliveries, no shuffle is needed as long as each month fits one bucket, or was bulk loaded
        and fits `MAX_UNSHUFFLED_BUCKETS`: the tasks that read it then write directly to its buckets.
        """
        fingerprints = self.silver_recipes(feed, months)
        df = self.cleaned(feed, months)
        sizes = self.bronze(feed).sizes(months)
        compressed_months = self.bronze(feed).compressed(months)
        ratios = dict.fromkeys(compressed_months, GZIP_BYTES_PER_SILVER_BYTE)
        estimated_sizes = {
            month: sizes[month] // ratios.get(month, BRONZE_BYTES_PER_SILVER_BYTE)
            for month in months
        }
        table, has_corrections = self.silver(feed).expecting(estimated_sizes), bool(
            self.corrected_months(feed, months)
        )
        multi_bucket_months = {
            month: count
            for month, count in table.bucket_counts(months).items()
            if count > 1
        }
        if (
            multi_bucket_months
            and not has_corrections
            and max(multi_bucket_months.values()) <= MAX_UNSHUFFLED_BUCKETS
        ):
            if all(
                month in compressed_months and entry.schema
                for month, entry in self.bronze(feed)
                .entries(multi_bucket_months)
                .items()
            ):
                table, df = replace(table, takes_groups=True), self.cleaned(
                    feed, months, apart=list(multi_bucket_months)
                )
        return _log_row_counts(
            table, table.replace(df, months, has_corrections, fingerprints)
        )

    def publish_labels(
        self, months: Months, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
    ) -> RowCounts:
        """Build gold labels from the silver ledger. A month holds one definition, so earlier labels are overwritten."""
        ledger = self.silver(LEDGER)
        fingerprints = self.label_recipes(months, definition)
        labels = gold.label_store(ledger.read(months), definition)
        sizes = ledger.sizes(months)
        store = self.label_store.expecting(
            {month: sizes[month] // LEDGER_BYTES_PER_LABEL_BYTE for month in months}
        )
        return _log_row_counts(
            store, store.replace(labels, months, recipes=fingerprints)
        )

    def publish_features(self, months: Months) -> RowCounts:
        """Join the three silver customer tables into gold. Partitioning by the store's buckets needs only one shuffle."""
        apply_session_defaults(self.spark)
        session = clone_session(self.spark, GROUPED_JOIN_SETTINGS)
        fingerprints = self.feature_recipes(months)
        silver_tables = (
            replace(self.silver(feed), spark=session) for feed in CUSTOMER_FEEDS
        )
        dfs, table_sizes = zip(
            *parallel_map(
                self.spark,
                lambda table: (table.read(months), table.sizes(months)),
                silver_tables,
            )
        )
        store = self.feature_store.expecting(
            {month: sum(sizes[month] for sizes in table_sizes) for month in months}
        )
        store.recover()
        for name, value in store.group_settings().items():
            session.conf.set(name, value)
        features = gold.feature_store(
            *dfs, self.frequent_customers(months), store.groups(months)
        )
        return _log_row_counts(
            store,
            replace(store, takes_groups=True).replace(
                features, months, recipes=fingerprints
            ),
        )

    def frequent_customers(self, months: Months) -> set[int] | None:
        """Return the hashes of customers with many silver rows, as recorded at write time, or None if unknown."""
        hashes_per_feed = [
            self.silver(feed).frequent_keys(months) for feed in CUSTOMER_FEEDS
        ]
        return None if None in hashes_per_feed else set().union(*hashes_per_feed)

    def silver_recipes(self, feed: Feed, months: Months) -> dict[date, str]:
        """Return each month's current build fingerprint. Incremental updates require the stored one to match."""
        return dict.fromkeys(months, self.rules.current().to_json(feed.declared))

    def label_recipes(
        self, months: Months, definition: LabelDefinition
    ) -> dict[date, str]:
        entries = self.silver(LEDGER).entries(months)
        return {
            month: f"{definition.name} of {entries[month].edition}" for month in months
        }

    def feature_recipes(self, months: Months) -> dict[date, str]:
        entries_per_feed = [
            self.silver(feed).entries(months) for feed in CUSTOMER_FEEDS
        ]
        return {
            month: " with ".join(
                str(entries[month].edition) for entries in entries_per_feed
            )
            for month in months
        }

    def outdated_months(self, feed: Feed, months: Months) -> list[date]:
        """Return the months that exist in bronze but have not been built in silver with the current rules."""
        outdated = self.silver(feed).made_otherwise(self.silver_recipes(feed, months))
        return sorted(set(outdated) - set(self.bronze(feed).absent(outdated)))

    def backfill_bronze(self, sources: Mapping[Feed, Source], months: Months) -> None:
        self._run(self._bronze_steps(sources, months))

    def backfill_silver(self, months: Months, feeds: Sequence[Feed] = FEEDS) -> None:
        self._run(self._silver_steps(months, feeds))

    def backfill_gold(
        self, months: Months, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
    ) -> None:
        self._run(self._gold_steps(months, definition))

    def backfill(
        self,
        sources: Mapping[Feed, Source],
        months: Months,
        definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
        run_id: str | None = None,
    ) -> None:
        """Process the four feeds through all layers, finishing each layer before the next starts.

        To recover from an interrupted run, rerun it. With a `run_id`, the rerun skips the tables and
        silver months that were already completed; use a new id whenever the feeds have changed.
        """
        if missing_feeds := [feed.name for feed in FEEDS if feed not in sources]:
            raise ValueError(f"no source given for: {', '.join(missing_feeds)}")
        if not months:
            return
        checkpoint_dir = self._journal(run_id, months, definition) if run_id else None
        self._run(self._bronze_steps(sources, months), checkpoint_dir)
        self._run(self._silver_steps(months, FEEDS, checkpoint_dir), checkpoint_dir)
        self._run(self._gold_steps(months, definition), checkpoint_dir)

    def reload_ledger(
        self,
        source: Source,
        months: Months,
        definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    ) -> None:
        """Rebuild the given ledger months from `source`, from bronze through to the labels."""
        if months:
            self.land(LEDGER, source, months)
            self.refine(LEDGER, months)
            self.publish_labels(months, definition)

    def tables(
        self, layers: Sequence[str] = LAYERS, feeds: Sequence[Feed] = FEEDS
    ) -> dict[tuple[str, str], SnapshotTable]:
        """Return the tables in the given layers that are built from the given feeds, keyed by layer and name."""
        tables = {("bronze", feed.name): self.bronze(feed) for feed in feeds}
        tables |= {("silver", feed.name): self.silver(feed) for feed in feeds}
        if LEDGER in feeds:
            tables["gold", LABEL_STORE] = self.label_store
        if all(feed in feeds for feed in CUSTOMER_FEEDS):
            tables["gold", FEATURE_STORE] = self.feature_store
        return {
            (layer, name): table
            for (layer, name), table in tables.items()
            if layer in layers
        }

    def inventory(
        self,
        months: Months,
        layers: Sequence[str] = LAYERS,
        feeds: Sequence[Feed] = FEEDS,
    ) -> DataFrame:
        """Count the stored rows, null values and defaults per table and month.

        The merge metadata columns, which identify a merged row's delivery, are excluded.
        """
        tables = self.tables(layers, feeds) if months else {}
        stats = parallel_map(
            self.spark,
            lambda table: compute_stored_stats(table, months),
            tables.values(),
        )
        return build_inventory_from_stats(self.spark, dict(zip(tables, stats)), months)

    def _bucketed(
        self,
        name: str,
        columns: Sequence[str],
        key: str,
        track_frequent_keys: bool = False,
    ) -> BucketedTable:
        options = {
            "key": key,
            "bucket_bytes": self.bucket_bytes,
            "notes_frequent_keys": track_frequent_keys,
        }
        return BucketedTable(self.spark, f"{self.root}/{name}", columns, **options)

    def _bronze_steps(
        self, sources: Mapping[Feed, Source], months: Months
    ) -> BuildSteps:
        return {
            f"bronze.{feed.name}": partial(self.land, feed, source, months)
            for feed, source in sources.items()
        }

    def _silver_steps(
        self, months: Months, feeds: Sequence[Feed], checkpoint_dir: str | None = None
    ) -> BuildSteps:
        step = (
            partial(self._refine_unfinished, checkpoint_dir)
            if checkpoint_dir
            else self.refine
        )
        return {f"silver.{feed.name}": partial(step, feed, months) for feed in feeds}

    def _refine_unfinished(
        self, checkpoint_dir: str, feed: Feed, months: Months
    ) -> RowCounts:
        """Run `refine`, skipping months already rewritten with the current rules since this run finished bronze."""
        table = self.silver(feed)
        versions_path = f"{checkpoint_dir}/silver.{feed.name}.editions"
        versions = {
            str(month): entry.edition for month, entry in table.entries(months).items()
        }
        try:
            initial_versions = json.loads(read_text_file(self.spark, versions_path))
        except json.JSONDecodeError:
            write_text_file(
                self.spark, versions_path, json.dumps(initial_versions := versions)
            )
        outdated = table.made_otherwise(self.silver_recipes(feed, months))
        pending = [
            month
            for month in months
            if month in outdated or versions[str(month)] == initial_versions[str(month)]
        ]
        return self.refine(feed, pending) if pending else {}

    def _gold_steps(self, months: Months, definition: LabelDefinition) -> BuildSteps:
        return {
            f"gold.{LABEL_STORE}": partial(self.publish_labels, months, definition),
            f"gold.{FEATURE_STORE}": partial(self.publish_features, months),
        }

    def _journal(self, run_id: str, months: Months, definition: LabelDefinition) -> str:
        """Return the checkpoint directory for a run's completed steps, unique to the given arguments."""
        arguments = json.dumps(
            [run_id, [month.isoformat() for month in months], definition.name]
        )
        return (
            f"{self.root}/_runs/{hashlib.sha256(arguments.encode()).hexdigest()[:20]}"
        )

    def _run(self, steps: BuildSteps, checkpoint_dir: str | None = None) -> None:
        """Run the independent steps of one layer in parallel."""

        def run_step(name: str) -> None:
            if checkpoint_dir and read_text_file(
                self.spark, f"{checkpoint_dir}/{name}"
            ):
                log.info("%s was finished by an earlier attempt", name)
                return
            counts = steps[name]()
            if checkpoint_dir:
                write_text_file(
                    self.spark,
                    f"{checkpoint_dir}/{name}",
                    f"{sum(counts.values())} rows\n",
                )

        parallel_map(self.spark, run_step, steps)


def run_backfill(
    spark: SparkSession,
    sources: Mapping[Feed, Source],
    root: str,
    start: str | date,
    end: str | date,
    dpd: int = DEFAULT_LABEL_DEFINITION.dpd,
    mob: int = DEFAULT_LABEL_DEFINITION.mob,
    run_id: str | None = None,
) -> DataFrame:
    """Build every month from `start` through `end` in all ten tables and return the inventory report."""
    months = generate_month_starts(start, end)
    definition = LabelDefinition(dpd, mob)
    mart = Datamart(spark, root)
    mart.backfill(sources, months, definition, run_id)
    return mart.inventory(months)


def run_snapshot(
    spark: SparkSession,
    sources: Mapping[Feed, Source],
    root: str,
    snapshot_date: str | date,
    dpd: int = DEFAULT_LABEL_DEFINITION.dpd,
    mob: int = DEFAULT_LABEL_DEFINITION.mob,
) -> None:
    """Run the scheduled job, which builds only the `snapshot_date` partition of all ten tables."""
    Datamart(spark, root).backfill(
        sources, [parse_date(snapshot_date)], LabelDefinition(dpd, mob)
    )


def ingest(
    spark: SparkSession,
    table: str,
    source: Source,
    root: str,
    start: str | date,
    end: str | date,
) -> DataFrame:
    """Ingest any feed that has a `snapshot_date` into a bronze table, and return the stored rows."""
    feed = get_feed(table)
    months = generate_month_starts(start, end)
    mart = Datamart(spark, root)
    mart.land(feed, source, months)
    return mart.bronze(feed).read(months)


def ingest_files(
    spark: SparkSession,
    table: str,
    files: CsvFiles,
    root: str,
    start: str | date,
    end: str | date,
) -> DataFrame:
    """Ingest external CSV files into bronze, and return every line as stored, with its outcome.

    Line counts per file and outcome are written to `reports/<table>`.
    """
    feed = get_feed(table)
    months = generate_month_starts(start, end)
    if not months:
        raise ValueError(f"there is no month from {start} to {end}")
    mart = Datamart(spark, root)
    mart.land(feed, files, months, traced=True)
    lines = mart.landed_lines(feed, months)
    report = lines.groupBy("file_name", "outcome").agg(F.count("*").alias("lines"))
    report_table = SnapshotTable(spark, f"{root}/reports/{feed.name}", partition="load")
    report_table.replace(
        report.withColumn("load", F.lit(make_load_name(months))),
        [make_load_name(months)],
    )
    return (
        lines.select("file_name", "outcome", "raw_line", *feed.declared)
        if feed.declared
        else lines
    )


def _log_row_counts(table: SnapshotTable, counts: RowCounts) -> RowCounts:
    for month, count in counts.items():
        log.info("%s: %d rows", table.folder(month), count)
    return counts
