"""Header discovery for a raw feed's files, and an index of the dates each file is known to contain.

Like Spark's own file listing, the driver keeps one entry per file but never opens the files.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql import functions as F

from lendmart.sources.files import escape_glob, read_text_file, write_text_file

FILE_IDENTITY_EXPRS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "unix_micros(_metadata.file_modification_time)",
)

# With both settings larger than any file, Spark neither splits files nor packs several into one partition.
ONE_FILE_PER_TASK_SETTINGS = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)
ROW_IDS_PER_TASK = 1 << 33

# Each scan statistic is packed into one integer: the file's hash, with a `date_code` or `FAULT_CODE` in
# the low bits. Files with colliding hashes get each other's dates, which only costs an unnecessary read.
DATE_CODE_BITS = 18
FILE_HASH_SQL = f"shiftleft(xxhash64({{}}), {DATE_CODE_BITS})"
FAULT_CODE = 0


@dataclass(frozen=True)
class RawFile:
    """Metadata and header line of a raw file.

    After the file has been scanned, `dates` holds the `date_code` of each of its dates, and
    `quarantined_by` identifies the load that quarantined its invalid lines, if it has any.
    """

    uri: str
    size: int
    modified: int
    hash: int
    header: str
    dates: list[int] | None = None
    quarantined_by: str | None = None

    @property
    def path(self) -> str:
        """The decoded, glob-escaped path to pass to Spark readers."""
        return escape_glob(unquote(self.uri))

    def is_needed(self, days: Iterable[date], load_id: str) -> bool:
        """Return whether a load of `days` must read this file. A rerun also overwrites the load's quarantine."""
        return (
            self.dates is None
            or self.quarantined_by == load_id
            or not set(self.dates).isdisjoint(map(date_code, days))
        )


def read_headers(spark: SparkSession, paths: Sequence[str]) -> list[RawFile]:
    """Return the non-empty files at `paths` with their headers. One task per file reads only the first line."""
    if not paths:
        return []
    session = spark.newSession()
    storage_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if not name.startswith("spark.")
    }
    for name, value in (storage_settings | ONE_FILE_PER_TASK_SETTINGS).items():
        session.conf.set(name, value)
    lines_df = session.read.text(list(paths)).selectExpr(
        f"struct({', '.join(FILE_IDENTITY_EXPRS)}, {FILE_HASH_SQL.format(FILE_IDENTITY_EXPRS[0])}, value) AS file",
        f"_metadata.file_block_start = 0 AND monotonically_increasing_id() % {ROW_IDS_PER_TASK} = 0 AS is_first",
    )
    # Each task stops at its local limit. Only one row passes the global limit, but every header is observed first.
    observation = Observation()
    if (
        not lines_df.observe(
            observation, F.expr("collect_set(IF(is_first, file, NULL)) AS files")
        )
        .limit(1)
        .count()
    ):
        return []
    return [RawFile(*file) for file in sorted(observation.get["files"])]


def date_code(day: date) -> int:
    """Encode a date as an integer: one code for the first of each month and one for all its other days."""
    return 24 * day.year + 2 * day.month + (day.day > 1)


def build_scan_stats_agg(uri_expr: str, day: str, is_invalid_expr: str) -> Column:
    """Build the `sightings` aggregate, which collects packed per-file scan statistics. Arguments are SQL expressions."""
    code_expr = f"IF({is_invalid_expr}, {FAULT_CODE}, 24 * year({day}) + 2 * month({day}) + int(day({day}) > 1))"
    return F.expr(
        f"collect_set({FILE_HASH_SQL.format(uri_expr)} + {code_expr}) AS sightings"
    )


def with_scan_stats(
    scanned_files: Iterable[RawFile], scan_stats: Iterable[int], load_id: str
) -> list[RawFile]:
    """Return the files with `dates` and `quarantined_by` set from the load's scan statistics."""
    codes_by_hash = defaultdict(set)
    for packed_stat in scan_stats:
        codes_by_hash[packed_stat >> DATE_CODE_BITS].add(
            packed_stat % (1 << DATE_CODE_BITS)
        )

    def apply_stats(file: RawFile) -> RawFile:
        file_codes = codes_by_hash[file.hash >> DATE_CODE_BITS]
        quarantined_by = (
            (file.quarantined_by or load_id) if FAULT_CODE in file_codes else None
        )
        return replace(
            file, dates=sorted(file_codes - {FAULT_CODE}), quarantined_by=quarantined_by
        )

    return [apply_stats(file) for file in scanned_files]


@dataclass(frozen=True)
class FileIndex:
    """A cache of a feed's file metadata from earlier loads. It is only an optimization, so it is safe to lose.

    A file is considered unchanged if its path, size and modification time are the same.
    """

    spark: SparkSession
    path: str

    def files_at(self, source: str) -> list[RawFile]:
        """List the files currently at `source`. Only new and modified files are opened."""
        cached = {(file.uri, file.size, file.modified): file for file in self._read()}
        if not cached:
            return read_headers(self.spark, [source])
        # The binaryFile source does not read a file unless its content column is selected.
        listed = list(
            map(
                tuple,
                self.spark.read.format("binaryFile")
                .load(source)
                .selectExpr(*FILE_IDENTITY_EXPRS)
                .collect(),
            )
        )
        new_files = read_headers(
            self.spark,
            [escape_glob(unquote(file[0])) for file in listed if file not in cached],
        )
        return sorted(
            [*new_files, *(cached[file] for file in listed if file in cached)],
            key=lambda file: file.uri,
        )

    def record(self, files: Collection[RawFile]) -> None:
        header_ids = {
            header: header_id
            for header_id, header in enumerate({file.header for file in files})
        }
        entries = [asdict(file) | {"header": header_ids[file.header]} for file in files]
        write_text_file(
            self.spark,
            self.path,
            json.dumps({"headers": list(header_ids), "files": entries}),
        )

    def _read(self) -> list[RawFile]:
        try:
            index = json.loads(read_text_file(self.spark, self.path))
        except json.JSONDecodeError:
            return []
        return [
            RawFile(**file | {"header": index["headers"][file["header"]]})
            for file in index["files"]
        ]
