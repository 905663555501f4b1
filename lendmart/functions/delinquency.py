"""Loan delinquency metrics derived from a single ledger row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

# A loan is late at 30 or more days past due (DPD) and in default at 90 or more.
LATE_DPD = 30
DEFAULT_DPD = 90

# 1,000 years. Longer arrears indicate a corrupt amount and would overflow the date.
MAX_MONTHS_BEHIND = 12_000

# Inclusive upper bound of each DPD bucket. "90+" is unbounded, and null DPD maps to "unknown".
BUCKET_UPPER_BOUNDS = {"current": 0, "1-29": 29, "30-59": 59, "60-89": 89}
DPD_BUCKETS = (*BUCKET_UPPER_BOUNDS, "90+", "unknown")


def months_on_book(installment_col: str) -> Column:
    """Return the loan age in months, taken from the installment number rather than a date difference."""
    return F.expr(f"CAST({quoted(installment_col)} AS INT)")


def installments_missed(overdue_col: str, due_col: str) -> Column:
    """Return arrears as a number of installments, rounded up. Negative values indicate prepayment.

    Returns 0 when nothing is due or the quotient overflows an int.
    """
    quotient = f"try_divide({quoted(overdue_col)}, {quoted(due_col)})"
    return F.expr(f"coalesce(try_cast(ceil({quotient}) AS INT), 0)")


def first_missed_date(snapshot_col: str, missed_col: str) -> Column:
    """Return the snapshot date minus one month per missed installment, or null if none were missed."""
    count = quoted(missed_col)
    return F.expr(
        f"IF({count} >= 1 AND {count} <= {MAX_MONTHS_BEHIND}, add_months({quoted(snapshot_col)}, -{count}), NULL)"
    )


def days_past_due(snapshot_col: str, first_missed_col: str, overdue_col: str) -> Column:
    """Return calendar days since the first missed date: 0 if nothing is overdue, else null if a date is null."""
    return F.expr(
        f"IF({quoted(overdue_col)} > 0, datediff({quoted(snapshot_col)}, {quoted(first_missed_col)}), 0)"
    )


def is_late(dpd_col: str = "dpd", threshold: int = LATE_DPD) -> Column:
    """Check whether DPD is at or above the threshold. Null DPD is treated as not late."""
    return F.expr(f"coalesce({quoted(dpd_col)} >= {literal(threshold)}, false)")


def threshold_label(dpd_col: str, threshold: int) -> Column:
    """Return `is_late` as a 0/1 label."""
    return is_late(dpd_col, threshold).cast("int")


def dpd_bucket(dpd_col: str = "dpd") -> Column:
    """Map days past due to a bucket name from `DPD_BUCKETS`."""
    dpd = quoted(dpd_col)
    cases = " ".join(
        f"WHEN {dpd} <= {bound} THEN {literal(name)}"
        for name, bound in BUCKET_UPPER_BOUNDS.items()
    )
    return F.expr(f"CASE WHEN {dpd} IS NULL THEN 'unknown' {cases} ELSE '90+' END")
