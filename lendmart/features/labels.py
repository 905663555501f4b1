"""Alternative definitions of loan default, for comparison with the label store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import is_late, threshold_label
from lendmart.functions.sqltext import literal
from lendmart.operators.conform import is_one_of
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition, filter_by_mob
from lendmart.schemas import LABEL_COLUMNS, SNAPSHOT_DATE
from lendmart.sources.snapshots import SnapshotTable

DEFINITION_GRID = tuple(
    LabelDefinition(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9, 12)
)


def build_label_grid(
    ledger: DataFrame, definitions: Sequence[LabelDefinition] = DEFINITION_GRID
) -> DataFrame:
    """Build label store rows for every definition in a single pass over the ledger."""
    if not definitions:
        raise ValueError("at least one label definition is needed")
    definition_structs = ", ".join(
        f"struct({literal(definition.name)} AS label_def, {definition.dpd} AS rule_dpd, {definition.mob} AS rule_mob)"
        for definition in dict.fromkeys(definitions)
    )
    return (
        ledger.filter(
            is_one_of("mob", sorted({definition.mob for definition in definitions}))
        )
        .selectExpr("*", f"inline(array({definition_structs}))")
        .filter("mob = rule_mob")
        .withColumn("label", F.expr("IF(dpd >= rule_dpd, 1, 0)"))
        .select(*LABEL_COLUMNS)
    )


def write_label_grid(
    ledger: DataFrame, definitions: Sequence[LabelDefinition], path: str
) -> DataFrame:
    """Write the labels partitioned by definition and read them back.

    Existing partitions for other definitions are left unchanged.
    """
    names = [definition.name for definition in dict.fromkeys(definitions)]
    table = SnapshotTable(
        ledger.sparkSession, path, LABEL_COLUMNS, partition="label_def"
    )
    table.replace(build_label_grid(ledger, definitions), names)
    return table.read(names)


def build_ever_late_labels(
    validated_ledger: DataFrame, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
) -> DataFrame:
    """Return each point-in-time label with a flag for whether the loan had ever reached the DPD threshold by then.

    The point-in-time label misses delinquencies that have cured. Rows after the label date are ignored.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    late_date = F.when(is_late("dpd", definition.dpd), F.col(SNAPSHOT_DATE))
    running_stats = validated_ledger.withColumns(
        {
            "worst_dpd": F.max("dpd").over(loan_window),
            "first_late_date": F.min(late_date).over(loan_window),
            "months_seen": F.count("*").over(loan_window),
        }
    )
    return filter_by_mob(running_stats, definition.mob).select(
        "loan_id",
        "customer_id",
        SNAPSHOT_DATE,
        threshold_label("dpd", definition.dpd).alias("point_label"),
        threshold_label("worst_dpd", definition.dpd).alias("ever_label"),
        "worst_dpd",
        "first_late_date",
        "months_seen",
    )
