"""Per-snapshot metadata recorded at write time, so that readers don't have to recompute it.

A snapshot's entry is removed before its files change and restored afterwards. An entry is therefore
either accurate or absent, and every reader has a slower fallback for snapshots without one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from lendmart.sources.files import read_text_file, write_text_file


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one snapshot; None means unknown.

    - `schema`: the schema of its files, as Spark JSON.
    - `edition`: a version ID that changes when it is replaced, but not when rows are appended or merged.
    - `recipe`: a writer-defined fingerprint of the inputs and logic that produced it.
    - `frequent`: hashes of the keys that may have many rows in it.
    """

    schema: str | None = None
    edition: str | None = None
    recipe: str | None = None
    frequent: list[int] | None = None


EMPTY_ENTRY = ManifestEntry()


@dataclass(frozen=True)
class Manifest:
    """A table's snapshot entries, stored in one small JSON file with the schemas deduplicated."""

    spark: SparkSession
    path: str

    def read(self) -> dict[str, ManifestEntry]:
        try:
            payload = json.loads(read_text_file(self.spark, self.path))
        except json.JSONDecodeError:
            return {}
        schemas = payload["schemas"]
        entries = payload["snapshots"]
        return {
            name: ManifestEntry(**entry | {"schema": schemas[entry["schema"]]})
            for name, entry in entries.items()
        }

    @contextmanager
    def changing(self, snapshots: Iterable[str]) -> Iterator[dict[str, ManifestEntry]]:
        """Remove the snapshots' entries and yield them for editing. They are written back only if the block succeeds."""
        entries = self.read()
        pending_entries = {
            name: entries.pop(name) for name in snapshots if name in entries
        }
        if pending_entries:
            self._write(entries)
        yield pending_entries
        self._write(self.read() | pending_entries)

    def _write(self, entries: dict[str, ManifestEntry]) -> None:
        schemas = list(dict.fromkeys(entry.schema for entry in entries.values()))
        serialized_entries = {
            name: asdict(entry) | {"schema": schemas.index(entry.schema)}
            for name, entry in entries.items()
        }
        write_text_file(
            self.spark,
            self.path,
            json.dumps({"schemas": schemas, "snapshots": serialized_entries}),
        )
