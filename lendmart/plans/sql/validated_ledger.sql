-- The silver ledger's keys that have a single version.
SELECT *
FROM (SELECT *, count(*) AS copies FROM silver_loans WHERE loan_id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY loan_id, snapshot_date) = 1
