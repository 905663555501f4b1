"""Data quality checks for the loan ledger and the labels derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import threshold_label
from lendmart.functions.sqltext import finite_or_null, literal
from lendmart.months import month_index
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition, label_store
from lendmart.schemas import LOAN_KEY, SNAPSHOT_DATE

# Check name -> (column, SQL expression for its expected value given the previous month's row).
ROLL_FORWARD_CHECKS = {
    "balance": ("balance", "double(previous.balance) - paid_amt"),
    "overdue": ("overdue_amt", "double(previous.overdue_amt) + due_amt - paid_amt"),
    "installment": ("installment_num", "double(previous.installment_num) + 1"),
}


def ledger_gaps(
    ledger_df: DataFrame, label_mob: int = DEFAULT_LABEL_DEFINITION.mob
) -> DataFrame:
    """Find ranges of missing months between a loan's consecutive rows in the silver ledger.

    `label_missed` flags gaps that include the month on book at which the loan should have been labelled.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    return (
        ledger_df.filter("loan_id IS NOT NULL")
        .groupBy(*LOAN_KEY)
        .agg(F.max("mob").alias("mob_before"))
        .withColumn("resumed", F.lead(SNAPSHOT_DATE).over(loan_window))
        .withColumn(
            "months_missing", month_index("resumed") - month_index(SNAPSHOT_DATE) - 1
        )
        .filter("months_missing > 0")
        .selectExpr(
            "loan_id",
            "add_months(snapshot_date, 1) AS gap_start",
            "add_months(resumed, -1) AS gap_end",
            "months_missing",
            "mob_before",
            f"mob_before < {label_mob} AND bigint(mob_before) + months_missing >= {label_mob} AS label_missed",
        )
    )


def ledger_reconciliation(
    validated_ledger_df: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Find balances, overdue amounts and installment numbers that do not roll forward from the previous month.

    Non-finite values and rows immediately after a gap are skipped.
    """
    snapshot_struct = F.struct(
        SNAPSHOT_DATE, *(column for column, _ in ROLL_FORWARD_CHECKS.values())
    )
    checks_sql = ", ".join(
        f"struct({literal(name)} AS check_name, {finite_or_null(expected)} AS expected, {finite_or_null(column)} AS actual)"
        for name, (column, expected) in ROLL_FORWARD_CHECKS.items()
    )
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    return (
        validated_ledger_df.withColumn(
            "previous", F.lag(snapshot_struct).over(loan_window)
        )
        .filter("add_months(previous.snapshot_date, 1) = snapshot_date")
        .selectExpr(*LOAN_KEY, f"inline(array({checks_sql}))")
        .filter(f"abs(actual - expected) > {literal(float(tolerance))}")
    )


def label_restatements(
    ledger_df: DataFrame,
    changes_df: DataFrame,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Find labels that would be added, removed or flipped by upserting the changes into the silver ledger.

    `changes_df` holds the latest delivery for each key. Only those keys can change, so the merged
    ledger is never built. If existing rows for a key conflict, the highest label is used.
    """
    old_labels_df = (
        label_store(ledger_df, definition)
        .groupBy(*LOAN_KEY)
        .agg(F.max("label").alias("old_label"))
    )
    new_label = F.when(
        F.col("mob") == definition.mob, threshold_label("dpd", definition.dpd)
    )
    return (
        changes_df.select(*LOAN_KEY, new_label.alias("new_label"), "delivery_id")
        .join(old_labels_df, list(LOAN_KEY), "left")
        .filter("NOT old_label <=> new_label")
        .selectExpr(
            *LOAN_KEY,
            "old_label",
            "new_label",
            """CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
                    ELSE 'flipped' END AS change_type""",
            "delivery_id",
        )
    )
