"""Configurable cleaning rules and their version history.

Rules are stored with the datamart and read by every run, merge and streaming micro-batch. Changes
are therefore picked up automatically, and rows are cleaned the same way on every ingestion path.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from lendmart.schemas import FEEDS
from lendmart.sources.files import move, list_paths, read_text_file, write_text_file

NUMERIC_COLUMNS = {
    name
    for feed in FEEDS
    for name, dtype in feed.declared.items()
    if dtype in ("int", "float")
}


@dataclass(frozen=True)
class CleaningRules:
    """Additional numeric columns to clean, on top of those silver always cleans.

    In `also_zeroed` columns, a single underscore is replaced with 0. In `also_underscored` columns,
    all underscores are stripped before casting.
    """

    also_underscored: frozenset[str] = frozenset()
    also_zeroed: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        for rule in fields(self):
            columns = frozenset(getattr(self, rule.name))
            if unknown_columns := columns - NUMERIC_COLUMNS:
                raise ValueError(
                    f"not numbers of any feed: {', '.join(sorted(unknown_columns))}"
                )
            object.__setattr__(self, rule.name, columns)

    def to_json(self, columns: Collection[str] = NUMERIC_COLUMNS) -> str:
        """Serialize the rules that apply to `columns`. Equal rules produce identical JSON."""
        return json.dumps(
            {
                rule.name: sorted(getattr(self, rule.name).intersection(columns))
                for rule in fields(self)
            }
        )


DEFAULT_CLEANING_RULES = CleaningRules()


@dataclass(frozen=True)
class CleaningRulesStore:
    """Stores each version of the rules as a numbered file in a directory. The latest version is active."""

    spark: SparkSession
    path: str

    def current(self) -> CleaningRules:
        versions = self._versions()
        return self._read(versions[-1]) if versions else DEFAULT_CLEANING_RULES

    def history(self) -> list[CleaningRules]:
        """Return every version of the rules in order, starting with the defaults."""
        return [DEFAULT_CLEANING_RULES, *map(self._read, self._versions())]

    def change(self, rules: CleaningRules) -> None:
        """Activate the given rules. Stored months keep their values until they are rebuilt or receive new rows."""
        if rules != self.current():
            # Write to a temporary file and rename it, so a crash leaves either the old or the new rules active.
            temp_path = f"{self.path}/_{uuid.uuid4().hex}.draft"
            write_text_file(self.spark, temp_path, rules.to_json())
            move(
                self.spark,
                temp_path,
                f"{self.path}/{len(self._versions()) + 1:06d}.json",
            )

    def _versions(self) -> list[str]:
        return list_paths(self.spark, self.path, "*.json")

    def _read(self, version: str) -> CleaningRules:
        return CleaningRules(
            **json.loads(read_text_file(self.spark, f"{self.path}/{version}"))
        )
