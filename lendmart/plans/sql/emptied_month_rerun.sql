-- What the ledger's tables store when the first half of 2024 comes from the late rows alone.
SELECT * EXCLUDE (late)
FROM monthly_tallies
WHERE table_name IN ('loan_daily', 'label_store') AND $in_calendar(snapshot_date)
  AND late = (snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-01')
