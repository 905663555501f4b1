"""Risk reports on the loan book.

The reports read the validated ledger, which has one row per loan and month, so per-loan windows are
bounded by the number of months in the calendar. Monetary amounts are summed in 64-bit precision.
"""
