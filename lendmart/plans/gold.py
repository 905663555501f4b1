"""Gold layer: loan default labels and the wide customer feature table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.delinquency import threshold_label
from lendmart.operators.joins import skew_aware_left_join
from lendmart.schemas import CLICKSTREAM, CUSTOMER_KEY, FINANCIALS, LABEL_COLUMNS


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is `dpd` or more days past due at `mob` months on book."""

    dpd: int = 30
    mob: int = 6

    def __post_init__(self) -> None:
        if not (isinstance(self.dpd, int) and isinstance(self.mob, int)):
            raise ValueError(
                f"dpd and mob must be whole numbers, got {self.dpd!r} and {self.mob!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


DEFAULT_LABEL_DEFINITION = LabelDefinition()


def filter_by_mob(ledger: DataFrame, mob: int) -> DataFrame:
    """Return the ledger rows at exactly `mob` months on book."""
    return ledger.filter(F.col("mob") == mob)


def with_label(ledger: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Add the `label` (0 when days past due is null) and `label_def` (the definition's name) columns."""
    return ledger.withColumns(
        {
            "label": threshold_label("dpd", definition.dpd),
            "label_def": F.lit(definition.name),
        }
    )


def label_store(
    ledger: DataFrame, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
) -> DataFrame:
    """Return one label per ledger row at the definition's month on book.

    Labels are point-in-time and carry the observation date: a loan that was delinquent earlier but
    has since cured is labelled 0, and a loan with no row for that month gets no label.
    """
    return with_label(filter_by_mob(ledger, definition.mob), definition).select(
        *LABEL_COLUMNS
    )


def feature_store(
    attributes: DataFrame,
    financials: DataFrame,
    clickstream: DataFrame,
    hot_keys: Collection[int] | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Left join financials and clickstream to attributes on customer and month.

    Unmatched rows get nulls in the right-side columns, and duplicate join keys fan out. Names and SSNs
    are not masked. `hot_keys` and `group` are passed to `skew_aware_left_join` as `frequent` and `group`.
    """
    right_tables = prefix_conflicting_columns(attributes, financials, clickstream)
    return skew_aware_left_join(
        attributes, right_tables, CUSTOMER_KEY, frequent=hot_keys, group=group
    )


def prefix_conflicting_columns(
    attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> Sequence[DataFrame]:
    """Return financials and clickstream, prefixing the feed name to non-key columns that an earlier table also has."""
    seen_columns = {name.lower() for name in attributes.columns}
    tables = []
    for feed, table in ((FINANCIALS, financials), (CLICKSTREAM, clickstream)):
        conflicts = [
            name
            for name in table.columns
            if name.lower() in seen_columns and name not in CUSTOMER_KEY
        ]
        seen_columns.update(name.lower() for name in table.columns)
        tables.append(
            table.withColumnsRenamed(
                {name: f"{feed.name}_{name}" for name in conflicts}
            )
        )
    return tables
