"""Month-over-month roll-forward of the loan book's balance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.schemas import SNAPSHOT_DATE

ENTRY_MOVEMENT_SQL = "CASE WHEN was_there THEN 'continuing' WHEN mob = 0 THEN 'originated' ELSE 'appeared' END"

EXIT_MOVEMENT_SQL = """CASE WHEN next_date IS NOT NULL THEN 'gap'
                    WHEN balance <= 0 AND mob < tenure THEN 'settled_early'
                    WHEN balance <= 0 THEN 'matured'
                    WHEN mob >= tenure THEN 'unpaid_at_term'
                    ELSE 'vanished' END"""


def compute_loan_book_movements(
    ledger: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate loans, opening balance, payments and closing balance by `movement` for each month after the first.

    A loan present in the month is 'continuing', 'originated' if new, or 'appeared' if it enters after
    origination. A loan present in the previous month but not this one is a 'gap' if it reappears later,
    and otherwise 'settled_early', 'matured', 'unpaid_at_term' or 'vanished'. Each month's closing
    balances therefore reconcile to the next month's opening balances. Expects one row per loan and month.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    lag_lead_columns = {
        "was_there": F.lag(SNAPSHOT_DATE)
        .over(loan_window)
        .eqNullSafe(F.add_months(SNAPSHOT_DATE, -1)),
        "earlier_balance": F.lag("balance").over(loan_window),
        "next_date": F.lead(SNAPSHOT_DATE).over(loan_window),
    }
    current_row_sql = f"""struct({SNAPSHOT_DATE}, {ENTRY_MOVEMENT_SQL} AS movement,
                         double(IF(was_there, earlier_balance, 0F)) AS opening_balance,
                         double(paid_amt) AS paid_amt, double(balance) AS closing_balance)"""
    exit_row_sql = f"""struct(add_months({SNAPSHOT_DATE}, 1) AS {SNAPSHOT_DATE}, {EXIT_MOVEMENT_SQL} AS movement,
                         double(balance) AS opening_balance, 0D AS paid_amt, 0D AS closing_balance)"""
    has_next_month_sql = f"next_date <=> add_months({SNAPSHOT_DATE}, 1)"
    return (
        ledger.withColumns(lag_lead_columns)
        .selectExpr(
            f"inline(array({current_row_sql}, IF({has_next_month_sql}, NULL, {exit_row_sql})))"
        )
        .filter(
            (F.col(SNAPSHOT_DATE) > first_month) & (F.col(SNAPSHOT_DATE) <= last_month)
        )
        .groupBy(SNAPSHOT_DATE, "movement")
        .agg(
            F.count("*").alias("loans"),
            *(
                F.sum(name).alias(name)
                for name in ("opening_balance", "paid_amt", "closing_balance")
            ),
        )
    )
