-- The raw ledger rows of the calendar's months.
SELECT * FROM (SELECT * REPLACE ($date(snapshot_date) AS snapshot_date) FROM loan_daily) WHERE $in_calendar(snapshot_date)
