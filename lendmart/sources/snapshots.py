"""Partitioned tables that are read and overwritten by snapshot. Snapshots may have different schemas."""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendmart.functions.csv_text import count_empty_fields
from lendmart.functions.sqltext import literal, quoted
from lendmart.operators.conform import is_one_of, require_columns
from lendmart.runtime import apply_session_defaults, parallel_map, temporary_folder
from lendmart.schemas import SNAPSHOT_DATE
from lendmart.sources import csv_files
from lendmart.sources.files import (
    resolve_hadoop_path,
    move,
    list_paths,
    read_text_file,
    has_min_input_size,
    get_path_sizes,
    write_text_file,
)
from lendmart.sources.manifest import EMPTY_ENTRY, ManifestEntry, Manifest
from lendmart.sources.raw_files import read_headers

Snapshot = date | str | int
RowCounts = dict[Snapshot, int]

READ_OPTIONS = {"csv": csv_files.READ_OPTIONS, "parquet": {"mergeSchema": "true"}}
WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS, "parquet": {}}

# CSV text is several times larger than the rows it encodes, so writes with at least this many input bytes are
# compressed, by the tasks that read the input (no shuffle). Gzip is not splittable, hence the row limit per file.
BULK_BYTES = 1 << 20
BULK_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

PARTITION_VALUE_PARSERS = {"date": date.fromisoformat, "int": int}

# A folder is compacted once it holds files from this many appends.
MAX_APPENDED_FILES = 200
APPENDED_FILE_PREFIX = "batch-"
DATA_FILE_GLOB = "[^._]*"

# Placeholder partition value for diverted rows. Spark readers skip folders with this suffix.
DIVERTED_ROWS_DIR = "diverted._COPYING_"


@dataclass(frozen=True)
class SnapshotTable:
    """A CSV or Parquet table with one partition folder per snapshot, normally by `snapshot_date`.

    `columns` sets the order of the declared columns on read; any other columns follow them. With
    `skip_damaged`, a corrupt file is treated as empty instead of failing the job.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str] = ()
    format: str = "parquet"
    partition: str = SNAPSHOT_DATE
    skip_damaged: bool = False

    def read(
        self,
        snapshots: Sequence[Snapshot] | None = None,
        required: Collection[str] = (),
        apart: Collection[Snapshot] = (),
    ) -> DataFrame:
        """Read the given snapshots, or the whole table, resolving columns by name.

        A column is null for files that lack it, unless it is `required`, which raises an error.
        Only the requested snapshots' folders are listed. A snapshot that was never written also raises,
        so it can't be mistaken for an empty one. A snapshot listed in `apart` shares no task with
        another, provided its schema is recorded in the manifest.
        """
        folders = {
            str(name): [self.folder(name)] for name in snapshots or self.snapshots()
        }
        rows = self._read_folders(folders, required, set(map(str, apart)))
        return rows if snapshots or snapshots is None else rows.limit(0)

    def replace(
        self,
        rows: DataFrame,
        snapshots: Sequence[Snapshot],
        rebalance: bool = True,
        recipes: Mapping[Snapshot, str] | None = None,
    ) -> RowCounts:
        """Overwrite the given snapshots with their matching rows and return the row count of each.

        Other snapshots are untouched, and a snapshot with no rows becomes empty but stays readable.
        New files become visible only after all are written, so a failed run is safe to retry.

        `rebalance` shuffles the rows into well-sized files, splitting large snapshots. Disable it for
        rows already partitioned by snapshot. CSV writes with at least `BULK_BYTES` of input are never
        shuffled and are gzip-compressed. `recipes` are recorded in the manifest for `made_otherwise`.
        """
        if not snapshots:
            return {}
        self.recover()
        with self._manifest.changing(map(str, snapshots)) as entries:
            counts, new_entry = self._write(rows, snapshots, rebalance)
            new_entry = replace(new_entry, edition=uuid.uuid4().hex)
            entries |= {
                str(name): replace(new_entry, recipe=(recipes or {}).get(name))
                for name in snapshots
            }
            entries.pop(DIVERTED_ROWS_DIR, None)
        return counts

    def replace_diverting(
        self,
        rows: DataFrame,
        snapshots: Sequence[Snapshot],
        column: str,
        on_diverted: Callable[[DataFrame | None], object],
    ) -> RowCounts:
        """Like `replace`, but exclude rows where `column` is not null and pass those values to `on_diverted`.

        The callback receives None if there are no such rows. The rows are computed only once: the same
        write stores the diverted values in a hidden folder, which is deleted after the callback returns.
        The table's first column must be a string.
        """
        payload_col = next(
            name for name in rows.columns if name not in (self.partition, column)
        )
        partition_expr = f"IF({quoted(column)} IS NULL, string({quoted(self.partition)}), '{DIVERTED_ROWS_DIR}')"
        routed_df = rows.withColumns(
            {
                self.partition: F.expr(partition_expr),
                payload_col: F.coalesce(*map(quoted, (column, payload_col))),
            }
        )
        counts = self.replace(routed_df.drop(column), [*snapshots, DIVERTED_ROWS_DIR])
        if not counts.pop(DIVERTED_ROWS_DIR):
            on_diverted(None)
            return counts
        file_schema = _parse_schema(self._schema_of(routed_df.drop(column)))
        reader = self.spark.read.schema(file_schema).options(
            **READ_OPTIONS[self.format]
        )
        on_diverted(
            reader.load(f"{self.folder(DIVERTED_ROWS_DIR)}/*", self.format).select(
                F.col(quoted(file_schema[0].name)).alias(column)
            )
        )
        fs, diverted_path = resolve_hadoop_path(
            self.spark, self.folder(DIVERTED_ROWS_DIR)
        )
        fs.delete(diverted_path, True)
        return counts

    def rewrite(self, rows: DataFrame, snapshots: Sequence[Snapshot]) -> None:
        """Like `replace`, but for rows derived from the same snapshots they overwrite.

        A retry can't repair such a run, since its input may be gone. The rows are therefore staged
        first, and a marker file in the table lets `recover` finish an interrupted rewrite.
        """
        with temporary_folder(self.spark, "rewrite") as staging_path:
            rows.write.parquet(staging_path)
            marker = {
                "staged": staging_path,
                "snapshots": [str(snapshot) for snapshot in snapshots],
            }
            write_text_file(self.spark, self._rewrite_note, json.dumps(marker))
            self._finish_rewrite()

    def recover(self) -> None:
        """Complete any interrupted `rewrite` or `append`."""
        self._finish_rewrite()
        for writer_id in self._writers():
            self._finish_append(writer_id)

    def blank_working_copies(self) -> None:
        """Clear uncommitted rows that interrupted writes left in the hidden staging folders."""
        self.recover()
        staging_globs = {
            f"{self._journal(writer_id)}/staged": f"*/{self._below_snapshot}"
            for writer_id in self._writers()
        }
        for folder, pattern in (
            staging_globs | {self.folder(DIVERTED_ROWS_DIR): DATA_FILE_GLOB}
        ).items():
            if list_paths(self.spark, folder, pattern):
                self._writer(self.spark.range(0)).save(folder)

    def add(self, rows: DataFrame) -> None:
        """Append the rows to their snapshots. Not idempotent: every call appends them again."""
        self.append(rows, "direct", self._last_batch("direct")["batch_id"] + 1)

    def append(
        self, rows: DataFrame, writer_id: str, batch_id: int, compact: bool = True
    ) -> bool:
        """Append the rows to their snapshots exactly once. Return False if the batch was already committed.

        Batch IDs must increase for each `writer_id`. A batch is staged in a hidden folder, recorded in
        the journal, and then moved into the table file by file, so a retry only has to finish the moves.
        Readers never see a row twice, and the file layout is the same as for `replace`.
        """
        self.recover()
        if self._last_batch(writer_id)["batch_id"] >= batch_id:
            return False
        journal = self._journal(writer_id)
        commit = {
            "batch_id": batch_id,
            "entry": asdict(self._stage(rows, f"{journal}/staged")),
        }
        write_text_file(self.spark, f"{journal}/last.json", json.dumps(commit))
        write_ids_by_folder = defaultdict(set)
        for path in self.files(self._finish_append(writer_id)):
            folder, _, name = path.rpartition("/")
            if name.startswith(APPENDED_FILE_PREFIX):
                write_ids_by_folder[folder].add(_extract_write_id(name))
        if compact and (
            to_compact := [
                folder
                for folder, ids in write_ids_by_folder.items()
                if len(ids) >= MAX_APPENDED_FILES
            ]
        ):
            self._compact(to_compact)
        return True

    def add_empty(self, rows: DataFrame, snapshots: Sequence[Snapshot]) -> None:
        """Create any missing snapshots as empty, readable partitions with the schema of `rows`."""
        if missing := self.absent(snapshots):
            with self._manifest.changing(map(str, missing)) as entries:
                self._write_empty(
                    rows, [self._first_folder(snapshot) for snapshot in missing]
                )
                entries |= dict.fromkeys(
                    map(str, missing),
                    ManifestEntry(self._schema_of(rows), uuid.uuid4().hex, frequent=[]),
                )

    def snapshots(self) -> list[str]:
        """List the stored snapshots as the partition values in their folder names."""
        partition_values = map(
            snapshot_of, list_paths(self.spark, self.path, f"{self.partition}=*")
        )
        return [name for name in partition_values if name != DIVERTED_ROWS_DIR]

    def absent(self, snapshots: Iterable[Snapshot]) -> list[Snapshot]:
        """Return the given snapshots that were never written."""
        stored = set(self.snapshots())
        return [snapshot for snapshot in snapshots if str(snapshot) not in stored]

    def entries(self, snapshots: Iterable[Snapshot]) -> dict[Snapshot, ManifestEntry]:
        """Return the manifest entry for each snapshot."""
        stored = set(self.snapshots())
        manifest = self._manifest.read()
        return {
            name: (
                manifest.get(str(name), EMPTY_ENTRY)
                if str(name) in stored
                else EMPTY_ENTRY
            )
            for name in snapshots
        }

    def made_otherwise(self, recipes: Mapping[Snapshot, str]) -> list[Snapshot]:
        """Return the stale snapshots: those whose recorded recipe differs or is unknown, including missing ones."""
        return [
            name
            for name, entry in self.entries(recipes).items()
            if entry.recipe != recipes[name]
        ]

    def files(self, snapshots: Collection[Snapshot]) -> list[str]:
        """List the snapshots' data files, relative to the table root. File names are unique across writes."""
        return self._listed(snapshots, self._below_snapshot)

    def sizes(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, int]:
        """Return the size in bytes of each snapshot. All of them must exist."""
        names = [f"{self.partition}={snapshot}" for snapshot in snapshots]
        return dict(zip(snapshots, get_path_sizes(self.spark, self.path, names)))

    def compressed(self, snapshots: Collection[Snapshot]) -> list[Snapshot]:
        """Return the given snapshots that contain gzip files."""
        gzipped = set(map(snapshot_of, self._listed(snapshots, f"{DATA_FILE_GLOB}.gz")))
        return [snapshot for snapshot in snapshots if str(snapshot) in gzipped]

    def line_counts(
        self, snapshots: Sequence[Snapshot]
    ) -> dict[Snapshot, tuple[int, int]] | None:
        """Count the rows and empty fields in each snapshot's CSV files from raw lines, most of which need no splitting.

        Return None unless all files share a header and have one complete record per line; the caller must then parse them.
        """
        schemas = {entry.schema for entry in self.entries(snapshots).values()}
        if self.format != "csv" or len(schemas) != 1 or None in schemas:
            return None
        column_names = _parse_schema(*schemas).names
        lines_df = self.spark.read.option("basePath", self.path).text(
            list(map(self.folder, snapshots)), lineSep="\n"
        )
        empty_count_col = F.when(
            F.col("value") != "", count_empty_fields("value", len(column_names))
        )
        # The collected result is small: lines are grouped by snapshot, header flag and empty-field count.
        histogram = (
            lines_df.groupBy(
                self.partition,
                F.col("value") == ",".join(column_names),
                empty_count_col,
            )
            .count()
            .collect()
        )

        counts = dict.fromkeys(map(str, snapshots), (0, 0))
        header_counts = Counter()
        for snapshot, is_header, empty_fields, count in histogram:
            if empty_fields is None:
                return None
            if is_header:
                header_counts[str(snapshot)] += count
            else:
                row_count, null_count = counts[str(snapshot)]
                counts[str(snapshot)] = (
                    row_count + count,
                    null_count + count * empty_fields,
                )
        if header_counts != Counter(map(snapshot_of, self.files(snapshots))):
            return None
        return {snapshot: counts[str(snapshot)] for snapshot in snapshots}

    def folder(self, snapshot: Snapshot) -> str:
        return f"{self.path}/{self.partition}={snapshot}"

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}/_manifest.json")

    @property
    def _rewrite_note(self) -> str:
        return f"{self.path}/_rewrite.json"

    @property
    def _below_snapshot(self) -> str:
        return DATA_FILE_GLOB

    def _first_folder(self, snapshot: Snapshot) -> str:
        return self.folder(snapshot)

    def _listed(self, snapshots: Collection[Snapshot], pattern: str) -> list[str]:
        partition_values = ",".join(map(str, snapshots))
        return (
            list_paths(
                self.spark,
                self.path,
                f"{self.partition}={{{partition_values}}}/{pattern}",
            )
            if snapshots
            else []
        )

    def _read_folders(
        self,
        folders: Mapping[str, Sequence[str]],
        required: Collection[str] = (),
        apart: Collection[str] = (),
    ) -> DataFrame:
        """Union one scan per manifest schema and per snapshot in `apart`. Planning these scans triggers no Spark job."""
        manifest = self._manifest.read()
        paths_by_scan = defaultdict(list)
        for snapshot, paths in folders.items():
            schema = manifest.get(snapshot, EMPTY_ENTRY).schema
            paths_by_scan[
                schema, snapshot if schema and snapshot in apart else None
            ] += paths
        paths_without_schema = paths_by_scan.pop((None, None), [])
        scans = [
            self._reader().schema(_parse_schema(schema)).load(paths)
            for (schema, _), paths in paths_by_scan.items()
        ]
        if paths_without_schema or not scans:
            scans += self._inferred(paths_without_schema or [self.path])
        for scan in scans if required else ():
            require_columns(scan, required)
        return self._ordered(
            reduce(
                lambda rows, other: rows.unionByName(other, allowMissingColumns=True),
                scans,
            )
        )

    def _inferred(self, folders: Sequence[str]) -> list[DataFrame]:
        """Return scans that infer their schema from the files; for CSV, one per distinct header."""
        paths_by_header = defaultdict(list)
        for file in read_headers(self.spark, folders) if self.format == "csv" else ():
            paths_by_header[file.header].append(file.path)
        return [
            self._reader().load(paths)
            for paths in paths_by_header.values() or [folders]
        ]

    def _write(
        self, rows: DataFrame, snapshots: Sequence[Snapshot], rebalance: bool
    ) -> tuple[RowCounts, ManifestEntry]:
        partition_values = self._as_values(rows, snapshots)
        output_df, options = self._laid_out(
            rows.filter(is_one_of(self.partition, partition_values)), rebalance
        )
        observation = Observation()
        writer = self._writer(
            output_df.observe(observation, self._tallies(partition_values)), "dynamic"
        ).options(**options)
        writer.partitionBy(self.partition).save(self.path)
        counts = dict(zip(snapshots, observation.get["row_counts"]))

        # Dynamic partition overwrite leaves a snapshot's old rows in place when there are no new ones.
        self._write_empty(
            rows,
            [
                self.folder(name)
                for name, count in counts.items()
                if not count and name != DIVERTED_ROWS_DIR
            ],
        )
        return counts, ManifestEntry(self._schema_of(rows))

    def _laid_out(
        self, rows: DataFrame, rebalance: bool
    ) -> tuple[DataFrame, Mapping[str, str]]:
        """Return the rows partitioned for writing, along with any extra writer options."""
        if self.format == "csv" and has_min_input_size(rows, BULK_BYTES):
            apply_session_defaults(self.spark)
            return rows, BULK_WRITE_OPTIONS
        return rows.hint("rebalance", self.partition) if rebalance else rows, {}

    def _write_empty(self, rows: DataFrame, folders: Sequence[str]) -> None:
        if folders:
            empty_df = self.spark.createDataFrame(
                [], rows.drop(self.partition).schema
            ).limit(0)
            parallel_map(
                self.spark, lambda folder: self._writer(empty_df).save(folder), folders
            )

    def _stage(self, rows: DataFrame, folder: str) -> ManifestEntry:
        output_df, options = self._laid_out(rows, rebalance=True)
        self._writer(output_df).options(**options).partitionBy(self.partition).save(
            folder
        )
        return ManifestEntry(self._schema_of(rows))

    def _compact(self, folders: Sequence[str]) -> None:
        snapshots = [snapshot_of(folder) for folder in folders]
        self.rewrite(self.read(snapshots), snapshots)

    def _finish_rewrite(self) -> None:
        if marker_json := read_text_file(self.spark, self._rewrite_note):
            marker = json.loads(marker_json)
            with self._manifest.changing(marker["snapshots"]) as entries:
                _, new_entry = self._write(
                    self.spark.read.parquet(marker["staged"]),
                    marker["snapshots"],
                    rebalance=True,
                )
                for name in marker["snapshots"]:
                    entries[name] = replace(
                        entries.get(name, EMPTY_ENTRY),
                        schema=new_entry.schema,
                        frequent=new_entry.frequent,
                    )
            write_text_file(self.spark, self._rewrite_note, "")

    def _finish_append(self, writer_id: str) -> set[str]:
        """Move the staged files of the writer's last committed batch into the table and return the affected snapshots."""
        journal = self._journal(writer_id)
        commit = self._last_batch(writer_id)
        if str(commit["batch_id"]) in (
            "-1",
            read_text_file(self.spark, f"{journal}/moved"),
        ):
            return set()

        def move_staged_file(path: str) -> None:
            folder, _, name = path.rpartition("/")
            move(
                self.spark,
                f"{journal}/staged/{path}",
                f"{self.path}/{folder}/{APPENDED_FILE_PREFIX}{name}",
            )

        staged_files = list_paths(
            self.spark,
            f"{journal}/staged",
            f"{self.partition}=*/{self._below_snapshot}",
        )
        affected_snapshots = set(map(snapshot_of, staged_files))
        added = ManifestEntry(**commit.get("entry", {}))
        new_snapshots = self.absent(affected_snapshots)
        with self._manifest.changing(affected_snapshots) as entries:
            parallel_map(self.spark, move_staged_file, staged_files)
            entries |= {
                name: self._extended(entries.get(name, EMPTY_ENTRY), added)
                for name in affected_snapshots
            }
            entries |= dict.fromkeys(
                new_snapshots, replace(added, edition=uuid.uuid4().hex)
            )
        write_text_file(self.spark, f"{journal}/moved", str(commit["batch_id"]))
        return affected_snapshots

    def _extended(self, old: ManifestEntry, added: ManifestEntry) -> ManifestEntry:
        """Merge the manifest entries of existing and appended files. Parquet schemas can be merged; CSV schemas can't."""
        frequent = (
            None
            if None in (old.frequent, added.frequent)
            else sorted({*old.frequent, *added.frequent})
        )
        if old.schema == added.schema:
            return replace(old, frequent=frequent)
        if self.format == "csv" or None in (old.schema, added.schema):
            return replace(old, schema=None, frequent=frequent)
        fields = {field.name.lower(): field for field in _parse_schema(old.schema)}
        type_matches = [
            fields.setdefault(new.name.lower(), new).dataType == new.dataType
            for new in _parse_schema(added.schema)
        ]
        return replace(
            old,
            schema=(
                StructType(list(fields.values())).json() if all(type_matches) else None
            ),
            frequent=frequent,
        )

    def _writers(self) -> list[str]:
        return list_paths(self.spark, f"{self.path}/_appends")

    def _journal(self, writer_id: str) -> str:
        return f"{self.path}/_appends/{writer_id}"

    def _last_batch(self, writer_id: str) -> dict:
        return json.loads(
            read_text_file(self.spark, f"{self._journal(writer_id)}/last.json")
            or '{"batch_id": -1}'
        )

    def _as_values(
        self, rows: DataFrame, snapshots: Iterable[Snapshot]
    ) -> list[Snapshot]:
        """Convert the snapshots to the data type of the partition column in `rows`."""
        partition_type = rows.schema[self.partition].dataType.simpleString()
        return [
            PARTITION_VALUE_PARSERS.get(partition_type, str)(str(snapshot))
            for snapshot in snapshots
        ]

    def _tallies(self, partition_values: Sequence[Snapshot]) -> Column:
        count_exprs = ", ".join(
            f"count_if({quoted(self.partition)} = {literal(value)})"
            for value in partition_values
        )
        return F.expr(f"array({count_exprs}) AS row_counts")

    def _schema_of(self, rows: DataFrame) -> str:
        """Return the schema of the data files as JSON. For CSV, every column is a string."""
        fields = [
            field for field in rows.schema.toNullable() if field.name != self.partition
        ]
        string_fields = [StructField(field.name, StringType()) for field in fields]
        return StructType(string_fields if self.format == "csv" else fields).json()

    def _reader(self) -> DataFrameReader:
        corrupt_file_options = (
            {"ignoreCorruptFiles": "true"} if self.skip_damaged else {}
        )
        return self.spark.read.format(self.format).options(
            **READ_OPTIONS[self.format], **corrupt_file_options, basePath=self.path
        )

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        options = {
            **WRITE_OPTIONS[self.format],
            "partitionOverwriteMode": overwrite_mode,
        }
        return rows.write.format(self.format).options(**options).mode("overwrite")

    def _ordered(self, rows: DataFrame) -> DataFrame:
        position = {name.lower(): index for index, name in enumerate(self.columns)}
        names = sorted(
            rows.columns, key=lambda name: position.get(name.lower(), len(position))
        )
        return rows if names == rows.columns else rows.selectExpr(*map(quoted, names))


@dataclass(frozen=True)
class CsvLineTable(SnapshotTable):
    """A CSV table written from preformatted lines, which avoids parsing and re-serializing their fields.

    Besides the partition column, the input has one column of well-formed lines without line breaks, named after the CSV header.
    """

    format: str = "csv"

    def replace_diverting(
        self,
        rows: DataFrame,
        snapshots: Sequence[Snapshot],
        column: str,
        on_diverted: Callable[[DataFrame | None], object],
    ) -> RowCounts:
        quoted_col = quoted(column)
        trailing_commas = "," * rows.drop(column, self.partition).columns[0].count(",")
        csv_line = F.expr(
            f"""concat('"', replace({quoted_col}, '"', '""'), '"{trailing_commas}')"""
        )
        return super().replace_diverting(
            rows.withColumn(column, csv_line), snapshots, column, on_diverted
        )

    def _schema_of(self, rows: DataFrame) -> str:
        (header,) = rows.drop(self.partition).columns
        return StructType(
            [StructField(name, StringType()) for name in header.split(",")]
        ).json()

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        return (
            super()._writer(rows, overwrite_mode).options(**csv_files.VERBATIM_OPTIONS)
        )


def snapshot_of(path: str) -> str:
    """Extract the snapshot's partition value from a path relative to the table root."""
    return path.partition("/")[0].partition("=")[2]


def _extract_write_id(name: str) -> str:
    """Extract the ID shared by all files of one write. Spark puts it between the task number and the first dot."""
    return name.removeprefix(APPENDED_FILE_PREFIX).partition(".")[0].split("-", 2)[-1]


def _parse_schema(schema: str) -> StructType:
    return StructType.fromJson(json.loads(schema))
