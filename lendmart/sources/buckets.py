"""Parquet snapshots that are hash-bucketed by a key, so that a small update rewrites little data.

    <table>/snapshot_date=<day>/key_bucket=<n>/

A row's bucket is the hash of its key modulo the snapshot's bucket count. The count is a power of two
that grows with the snapshot, keeping each bucket at about one file. The last bucket's directory always
exists, so the count can be derived from it. Tables with the same key have aligned buckets even if their
bucket counts differ.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted
from lendmart.operators.conform import is_one_of
from lendmart.runtime import parallel_map
from lendmart.schemas import IDENTIFYING_COLUMNS
from lendmart.sources.files import (
    exists,
    move,
    list_paths,
    read_text_file,
    has_min_input_size,
    write_text_file,
)
from lendmart.sources.manifest import EMPTY_ENTRY, ManifestEntry
from lendmart.sources.snapshots import (
    BULK_BYTES,
    DATA_FILE_GLOB,
    RowCounts,
    Snapshot,
    SnapshotTable,
    snapshot_of,
)

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 64 << 20

# Large buckets are subdivided into `groups` small enough for a task to sort in memory.
GROUP_BYTES = 16 << 20

# Groups are hash-partitioned, so use several shuffle partitions per group to limit skew from collisions.
PARTITIONS_PER_GROUP = 8

# Unchanged rows are copied file by file, until the buckets have this many files on average.
MAX_FILES_PER_BUCKET = 8

# The top-k sketch computed on write finds every key with more than about 1 in 500 rows. Only keys with at
# least FREQUENT_KEY_MIN_ROWS rows are recorded: below that, a three-table join still fits in one task.
SKETCH_SIZE = 2_000
FREQUENT_KEY_MIN_ROWS = 32

# Where Spark stages the output of a dynamic partition overwrite until it is committed.
STAGING_DIR_GLOB = ".spark-staging-*"


@dataclass(frozen=True)
class BucketSelection:
    """A subset of a snapshot's buckets; `count` is the snapshot's total bucket count."""

    count: int
    numbers: frozenset[int]


BucketsBySnapshot = Mapping[Snapshot, BucketSelection]


class LostBucketError(RuntimeError):
    """A write failed after deleting a bucket's old files but before moving in the new ones."""


@dataclass(frozen=True, kw_only=True)
class BucketedTable(SnapshotTable):
    """A table whose snapshots are bucketed by `key` into at least `min_buckets` buckets of up to about `bucket_bytes`.

    With `notes_frequent_keys`, every write also records frequent keys using a top-k sketch. With `takes_groups`,
    `replace` assumes that its input is already partitioned by `groups` or by snapshot, and skips the shuffle.
    """

    key: str
    bucket_bytes: int = BUCKET_BYTES
    min_buckets: int = 1
    notes_frequent_keys: bool = False
    takes_groups: bool = False
    expected_sizes: Mapping[str, int] = field(default_factory=dict, compare=False)

    def expecting(self, sizes: Mapping[Snapshot, int]) -> BucketedTable:
        """Return a copy with estimated snapshot sizes in bytes. Underestimates are corrected on the next update."""
        return replace(
            self,
            expected_sizes={str(snapshot): size for snapshot, size in sizes.items()},
        )

    def bucket_counts(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, int]:
        """Return the bucket count that `replace` would use for each snapshot."""
        return self._due_counts(self._buckets(snapshots), self.bucket_bytes)

    def groups(self, snapshots: Collection[Snapshot]) -> Column:
        """Return a group ID column. Rows should share an ID only if `replace` would write them to the same bucket."""
        counts = self._due_counts(self._buckets(snapshots), self._group_bytes)
        return F.xxhash64(quoted(self.partition), F.expr(self._number(counts)))

    def group_settings(self) -> dict[str, str]:
        """Return Spark settings under which each task reads or sorts about one of the `groups`, at any expected size."""
        min_partitions = PARTITIONS_PER_GROUP * (
            sum(self.expected_sizes.values()) // self._group_bytes
        )
        num_partitions = max(
            min_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        # A task that writes to many partitions buffers all of its input in memory, so cap the input split size too.
        return {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.files.maxPartitionBytes": str(GROUP_BYTES),
        }

    def frequent_keys(self, snapshots: Collection[Snapshot]) -> set[int] | None:
        """Return the `xxhash64` of each frequent key in the snapshots, or None if unknown."""
        key_hashes = [entry.frequent for entry in self.entries(snapshots).values()]
        return None if None in key_hashes else set().union(*key_hashes)

    def parts_of(
        self, keys_df: DataFrame, snapshots: Collection[Snapshot]
    ) -> BucketsBySnapshot:
        """Return the buckets of the stored snapshots that the keys map to.

        No Spark job is needed unless a snapshot has multiple buckets.
        """
        self.recover()
        if lost_dirs := self._swap()["folders"]:
            raise LostBucketError(
                f"{self.path}/{lost_dirs[0]} was lost in a failed write; replace its snapshot"
            )
        counts = self._grown(snapshots)
        if all(count == 1 for count in counts.values()):
            return dict.fromkeys(snapshots, BucketSelection(1, frozenset([0])))
        bucket_rows = (
            self._placed(keys_df, counts)
            .groupBy(self.partition)
            .agg(F.collect_set(BUCKET_COLUMN))
            .collect()
        )
        bucket_ids = {
            str(snapshot): frozenset(buckets) for snapshot, buckets in bucket_rows
        }
        return {
            name: BucketSelection(count, bucket_ids[str(name)])
            for name, count in counts.items()
            if str(name) in bucket_ids
        }

    def read_parts(self, selections: BucketsBySnapshot) -> DataFrame:
        """Read all buckets that overlap `selections`, which may come from another table."""
        bucket_dirs = {}
        for snapshot, existing in self._buckets(selections).items():
            if existing is None or not existing.numbers:
                bucket_dirs[str(snapshot)] = [self.folder(snapshot)]
                continue
            modulus = min(existing.count, selections[snapshot].count)
            selected_ids = {
                bucket_id % modulus for bucket_id in selections[snapshot].numbers
            }
            if bucket_ids := sorted(
                bucket_id
                for bucket_id in existing.numbers
                if bucket_id % modulus in selected_ids
            ):
                bucket_dirs[str(snapshot)] = [
                    self._bucket_folder(snapshot, bucket_id) for bucket_id in bucket_ids
                ]
        return (
            self._read_folders(bucket_dirs)
            if bucket_dirs
            else self.read(list(selections)).limit(0)
        )

    def replace_parts(
        self,
        df: DataFrame,
        selections: BucketsBySnapshot,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the buckets selected by `parts_of` with their rows from `df`. No other file is touched.

        `df` is written once and may be derived from the buckets it replaces. After an interrupted
        write and `recover`, each bucket is complete and either entirely old or entirely new.

        `unchanged_df` holds additional rows to retain, filtered from `read_parts` without a shuffle.
        If it is large, the tasks that read it write it back directly.
        """
        if not selections:
            return
        counts = {
            snapshot: selection.count for snapshot, selection in selections.items()
        }
        bucketed_df = self._placed(df, counts)
        copy_unchanged = unchanged_df is not None and self._is_worth_copying(
            unchanged_df, selections
        )
        if copy_unchanged:
            bucketed_df = bucketed_df.hint("rebalance", self.partition, BUCKET_COLUMN)
        if unchanged_df is not None:
            bucketed_df = bucketed_df.unionByName(
                self._placed(unchanged_df, counts), allowMissingColumns=True
            )
        predicates = (
            f"{quoted(self.partition)} = {literal(value)}"
            + (
                f" AND {BUCKET_COLUMN} IN ({', '.join(map(str, selection.numbers))})"
                if len(selection.numbers) < selection.count
                else ""
            )
            for value, selection in zip(
                self._as_values(df, selections), selections.values()
            )
        )
        existing = self._buckets(selections)
        targets = {
            name: BucketSelection(
                selection.count, selection.numbers & existing[name].numbers
            )
            for name, selection in selections.items()
        }
        target_dirs = [
            f"{self.partition}={name}/{BUCKET_COLUMN}={bucket_id}"
            for name in targets
            for bucket_id in targets[name].numbers
        ]
        with self._manifest.changing(map(str, selections)) as entries:
            self._note_swap(
                target_dirs, list_paths(self.spark, self.path, STAGING_DIR_GLOB)
            )
            _, new_entry = self._overwrite(
                bucketed_df.filter(" OR ".join(predicates)),
                targets,
                rebalance=not copy_unchanged,
            )
            self._note_swap([], [])
            entries |= {
                str(name): self._extended(
                    entries.get(str(name), EMPTY_ENTRY), new_entry
                )
                for name in selections
            }

    def recover(self) -> None:
        """Restore buckets left mid-swap by an interrupted `replace_parts`, then run the base table's recovery."""
        swap_log = self._swap()
        if swap_log["folders"]:
            staging_dirs = set(
                list_paths(self.spark, self.path, STAGING_DIR_GLOB)
            ) - set(swap_log["earlier"])
            lost_dirs = [
                bucket_dir
                for bucket_dir in swap_log["folders"]
                if not self._restored(bucket_dir, staging_dirs)
            ]
            self._note_swap(lost_dirs, [*swap_log["earlier"], *staging_dirs])
        super().recover()

    @property
    def _group_bytes(self) -> int:
        return min(self.bucket_bytes, GROUP_BYTES)

    @property
    def _below_snapshot(self) -> str:
        return f"{BUCKET_COLUMN}=*/{DATA_FILE_GLOB}"

    def _first_folder(self, snapshot: Snapshot) -> str:
        return self._bucket_folder(snapshot, 0)

    def _bucket_folder(self, snapshot: Snapshot, bucket_id: int) -> str:
        return f"{self.folder(snapshot)}/{BUCKET_COLUMN}={bucket_id}"

    def _buckets(
        self, snapshots: Collection[Snapshot]
    ) -> dict[Snapshot, BucketSelection | None]:
        """Return each snapshot's existing buckets, or None if it has unbucketed files, as other writers produce."""
        names_by_snapshot = defaultdict(list)
        for path in self._listed(snapshots, DATA_FILE_GLOB):
            names_by_snapshot[snapshot_of(path)].append(path.rpartition("/")[2])

        def parse_buckets(names: list[str]) -> BucketSelection | None:
            if not all(name.startswith(f"{BUCKET_COLUMN}=") for name in names):
                return None
            bucket_ids = frozenset(int(name.partition("=")[2]) for name in names)
            return BucketSelection(
                _next_power_of_two(max(bucket_ids, default=0) + 1), bucket_ids
            )

        return {
            snapshot: parse_buckets(names_by_snapshot[str(snapshot)])
            for snapshot in snapshots
        }

    def _grown(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, int]:
        """Rebucket snapshots that are unbucketed or over twice their target size, and return all bucket counts."""
        existing, sizes = self._buckets(snapshots), self.sizes(snapshots)
        size_limits = {
            name: 2 * self.bucket_bytes * buckets.count if buckets else -1
            for name, buckets in existing.items()
        }
        if oversized := [name for name in snapshots if sizes[name] > size_limits[name]]:
            self.expecting(sizes).rewrite(self.read(oversized), oversized)
            existing |= self._buckets(oversized)
        return {name: buckets.count for name, buckets in existing.items()}

    def _is_worth_copying(
        self, unchanged_df: DataFrame, selections: BucketsBySnapshot
    ) -> bool:
        """Check whether the input files are large and few enough to copy. Otherwise a shuffle compacts each bucket."""
        num_buckets = sum(len(selection.numbers) for selection in selections.values())
        files = [
            uri for uri in unchanged_df.inputFiles() if f"/{BUCKET_COLUMN}=" in uri
        ]
        return len(files) < MAX_FILES_PER_BUCKET * num_buckets and has_min_input_size(
            unchanged_df, BULK_BYTES
        )

    def _placed(self, df: DataFrame, counts: Mapping[Snapshot, int]) -> DataFrame:
        return df.withColumn(
            BUCKET_COLUMN,
            F.expr(
                self._number(dict(zip(self._as_values(df, counts), counts.values())))
            ),
        )

    def _number(self, counts: Mapping[Snapshot, int]) -> str:
        cases = " ".join(
            f"WHEN {literal(value)} THEN {count}"
            for value, count in counts.items()
            if count > 1
        )
        bucket_sql = f"int(pmod(xxhash64({quoted(self.key)}), CASE {quoted(self.partition)} {cases} ELSE 1 END))"
        return bucket_sql if cases else "0"

    def _due_counts(
        self, existing: Mapping[Snapshot, BucketSelection | None], bucket_bytes: int
    ) -> dict[Snapshot, int]:
        """Return the target bucket counts. They never decrease, so the new directories cover all the old ones."""
        counts = {}
        for name, buckets in existing.items():
            required_count = math.ceil(
                self.expected_sizes.get(str(name), 0) / bucket_bytes
            )
            counts[name] = _next_power_of_two(
                max(required_count, self.min_buckets, buckets.count if buckets else 1)
            )
        return counts

    def _write(
        self, df: DataFrame, snapshots: Sequence[Snapshot], rebalance: bool
    ) -> tuple[RowCounts, ManifestEntry]:
        existing, targets = self._buckets(snapshots), {}
        counts = self._due_counts(existing, self.bucket_bytes)
        for name, buckets in existing.items():
            targets[name] = BucketSelection(
                counts[name],
                frozenset([counts[name] - 1, *(buckets.numbers if buckets else ())]),
            )
        bucketed_df, rebalance = self._placed(df, counts), not self.takes_groups and (
            rebalance or max(counts.values()) > 1
        )

        def write_batch(batch: Sequence[Snapshot]) -> tuple[RowCounts, ManifestEntry]:
            batch_df = bucketed_df.filter(
                is_one_of(self.partition, self._as_values(df, batch))
            )
            return self._overwrite(
                batch_df,
                {name: targets[name] for name in batch},
                rebalance,
                existing[batch[0]] is None,
            )

        batches = [
            [name for name in snapshots if existing[name]],
            *([name] for name in snapshots if not existing[name]),
        ]
        counts_per_batch, entries = zip(
            *parallel_map(self.spark, write_batch, filter(None, batches))
        )
        swap_log = self._swap()
        replaced = set(map(str, snapshots))
        if swap_log["folders"]:
            self._note_swap(
                [
                    path
                    for path in swap_log["folders"]
                    if snapshot_of(path) not in replaced
                ],
                swap_log["earlier"],
            )
        key_hashes = (
            sorted({key for entry in entries for key in entry.frequent})
            if self.notes_frequent_keys
            else None
        )
        row_counts = {
            name: count
            for batch_counts in counts_per_batch
            for name, count in batch_counts.items()
        }
        return {name: row_counts[name] for name in snapshots}, replace(
            entries[0], frequent=key_hashes
        )

    def _overwrite(
        self,
        bucketed_df: DataFrame,
        targets: BucketsBySnapshot,
        rebalance: bool,
        overwrite_snapshot: bool = False,
    ) -> tuple[RowCounts, ManifestEntry]:
        """Overwrite the buckets that receive rows, and truncate the remaining buckets in `targets`.

        With `overwrite_snapshot`, `targets` must hold a single snapshot, whose whole directory is overwritten.
        """
        is_multi_bucket = any(selection.count > 1 for selection in targets.values())
        observation = Observation()
        bucket_metrics = (
            [
                F.expr(
                    f"collect_set(struct({quoted(self.partition)}, {BUCKET_COLUMN})) AS filled"
                )
            ]
            if is_multi_bucket
            else []
        )
        output_df = (
            bucketed_df.hint("rebalance", self.partition, BUCKET_COLUMN)
            if rebalance
            else bucketed_df
        )
        output_df = output_df.observe(
            observation,
            self._tallies(self._as_values(bucketed_df, targets)),
            *bucket_metrics,
            *self._sketch(),
        )
        if overwrite_snapshot:
            self._writer(output_df.drop(self.partition)).partitionBy(
                BUCKET_COLUMN
            ).save(self.folder(*targets))
        else:
            self._writer(output_df, "dynamic").partitionBy(
                self.partition, BUCKET_COLUMN
            ).save(self.path)
        metrics = observation.get
        row_counts = dict(zip(targets, metrics["row_counts"]))
        written_buckets = (
            metrics["filled"]
            if is_multi_bucket
            else [(name, 0) for name in targets if row_counts[name]]
        )
        empty_buckets = {
            (str(name), bucket_id)
            for name in targets
            for bucket_id in targets[name].numbers
        }
        empty_buckets -= {(str(name), bucket_id) for name, bucket_id in written_buckets}
        self._write_empty(
            bucketed_df.drop(BUCKET_COLUMN),
            [self._bucket_folder(*bucket) for bucket in empty_buckets],
        )
        return row_counts, self._entry(bucketed_df, metrics)

    def _stage(self, df: DataFrame, staging_dir: str) -> ManifestEntry:
        bucketed_df = self._placed(df, self._grown(self.snapshots()))
        observation = Observation()
        observed_df = bucketed_df.hint(
            "rebalance", self.partition, BUCKET_COLUMN
        ).observe(observation, F.count("*"), *self._sketch())
        self._writer(observed_df).partitionBy(self.partition, BUCKET_COLUMN).save(
            staging_dir
        )
        return self._entry(bucketed_df, observation.get)

    def _compact(self, bucket_dirs: Sequence[str]) -> None:
        bucket_ids = defaultdict(set)
        for bucket_dir in bucket_dirs:
            bucket_ids[snapshot_of(bucket_dir)].add(int(bucket_dir.rpartition("=")[2]))
        selections = {
            name: BucketSelection(buckets.count, frozenset(bucket_ids[name]))
            for name, buckets in self._buckets(bucket_ids).items()
        }
        self.replace_parts(self.read_parts(selections), selections)

    def _sketch(self) -> list[Column]:
        hash_sql = f"IF({quoted(self.key)} IS NULL, NULL, xxhash64({quoted(self.key)}))"
        sketch_sql = (
            f"approx_top_k({hash_sql}, {SKETCH_SIZE}, {SKETCH_SIZE}) AS frequent"
        )
        return [F.expr(sketch_sql)] if self.notes_frequent_keys else []

    def _entry(
        self, bucketed_df: DataFrame, metrics: Mapping[str, list]
    ) -> ManifestEntry:
        key_hashes = [
            key
            for key, count in metrics.get("frequent", ())
            if key is not None and count >= FREQUENT_KEY_MIN_ROWS
        ]
        return ManifestEntry(
            self._schema_of(bucketed_df.drop(BUCKET_COLUMN)),
            frequent=key_hashes if self.notes_frequent_keys else None,
        )

    def _inferred(self, directories: Sequence[str]) -> list[DataFrame]:
        """Load bucketed and unbucketed directories separately, since Spark can't scan mixed partition depths."""
        dirs_by_depth = defaultdict(list)
        for directory in directories:
            dirs_by_depth[
                f"/{BUCKET_COLUMN}=" in directory
                or bool(list_paths(self.spark, directory, f"{BUCKET_COLUMN}=*"))
            ].append(directory)
        return [self._reader().load(paths) for paths in dirs_by_depth.values()]

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        """Return a writer without dictionary encoding for high-cardinality columns, where it is slow and saves little."""
        high_cardinality_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "float" or name in (self.key, *IDENTIFYING_COLUMNS)
        ]
        options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in high_cardinality_columns
        }
        return super()._writer(df, overwrite_mode).options(**options)

    def _ordered(self, df: DataFrame) -> DataFrame:
        return super()._ordered(df.drop(BUCKET_COLUMN))

    def _swap(self) -> dict[str, list[str]]:
        """Read the swap log: the bucket directories being swapped (`folders`) and stale staging directories (`earlier`)."""
        return json.loads(
            read_text_file(self.spark, f"{self.path}/_swap.json") or '{"folders": []}'
        )

    def _note_swap(
        self, bucket_dirs: Sequence[str], stale_staging_dirs: Sequence[str]
    ) -> None:
        write_text_file(
            self.spark,
            f"{self.path}/_swap.json",
            json.dumps({"folders": bucket_dirs, "earlier": stale_staging_dirs}),
        )

    def _restored(self, bucket_dir: str, staging_dirs: Collection[str]) -> bool:
        if exists(self.spark, f"{self.path}/{bucket_dir}"):
            return True
        staged_paths = [
            staged_path
            for name in staging_dirs
            if exists(self.spark, staged_path := f"{self.path}/{name}/{bucket_dir}")
        ]
        if staged_paths:
            move(self.spark, staged_paths[0], f"{self.path}/{bucket_dir}")
        return bool(staged_paths)


def _next_power_of_two(minimum: int) -> int:
    return 1 << (minimum - 1).bit_length()
