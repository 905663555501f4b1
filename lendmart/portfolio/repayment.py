"""Loan-level repayment history: delinquency episodes and installment settlement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal
from lendmart.months import month_index
from lendmart.schemas import SNAPSHOT_DATE

# Monthly amounts at or above this value are treated as corrupt.
AMOUNT_UPPER_BOUND = 1_000_000_000


def delinquency_episodes(ledger_df: DataFrame, last_month: date) -> DataFrame:
    """Return one row per run of consecutive months in which a loan has an overdue amount.

    The outcome is 'cured' if nothing is overdue the following month, 'open' if the episode extends
    to the ledger's last month, and 'unobserved' if the loan has no row for the following month.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    return (
        ledger_df.withColumn(
            "continues",
            F.lead(SNAPSHOT_DATE).over(loan_window) == F.add_months(SNAPSHOT_DATE, 1),
        )
        .filter("overdue_amt > 0")
        # Gaps and islands: month index minus row number is constant across consecutive months.
        .withColumn(
            "run", month_index(SNAPSHOT_DATE) - F.row_number().over(loan_window)
        )
        .groupBy("loan_id", "run")
        .agg(
            F.expr("min(snapshot_date) AS start_date"),
            F.expr("max(snapshot_date) AS end_date"),
            F.expr("int(count(*)) AS months"),
            F.expr("max(dpd) AS worst_dpd"),
            F.expr("max(overdue_amt) AS peak_overdue"),
            F.expr("max_by(continues, snapshot_date) AS cured"),
        )
        .selectExpr(
            "loan_id",
            "row_number() OVER (PARTITION BY loan_id ORDER BY start_date) AS episode_no",
            *("start_date", "end_date", "months", "worst_dpd", "peak_overdue"),
            f"""CASE WHEN cured THEN 'cured' WHEN end_date = {literal(last_month)} THEN 'open'
                     ELSE 'unobserved' END AS outcome""",
        )
    )


def installment_settlement(ledger_df: DataFrame) -> DataFrame:
    """Compute each installment's settlement date, allocating payments to the oldest installment first (FIFO).

    Overpayments carry forward to later installments. Amounts are in integer cents; negative and
    implausibly large amounts are treated as 0.
    """
    loan_window = Window.partitionBy("loan_id")
    cumulative_window = loan_window.orderBy(SNAPSHOT_DATE)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ledger_df.withColumns(
            {"due_cents": _to_cents("due_amt"), "paid_cents": _to_cents("paid_amt")}
        )
        .withColumns(
            {
                "owed": F.sum("due_cents").over(cumulative_window),
                "paid": F.sum("paid_cents").over(cumulative_window),
            }
        )
        .withColumns(
            {
                "payments": F.collect_list(F.struct(SNAPSHOT_DATE, "paid")).over(
                    unbounded_window
                ),
                "paid_in_all": F.max("paid").over(unbounded_window),
            }
        )
        .filter("due_cents > 0")
        .withColumn(
            "covered_date",
            F.expr(
                "array_min(filter(payments, month -> month.paid >= owed).snapshot_date)"
            ),
        )
        .withColumn(
            "settled_date",
            F.expr("IF(covered_date < snapshot_date, snapshot_date, covered_date)"),
        )
        .selectExpr(
            "loan_id",
            "snapshot_date AS due_date",
            "due_cents",
            "settled_date",
            "datediff(settled_date, snapshot_date) AS days_late",
            "least(due_cents, greatest(owed - paid_in_all, 0)) AS unpaid_cents",
        )
    )


def _to_cents(amount_col: str) -> Column:
    return F.expr(
        f"IF({amount_col} >= 0 AND {amount_col} < {AMOUNT_UPPER_BOUND}, floor(double({amount_col}) * 100 + 0.5D), 0)"
    )
