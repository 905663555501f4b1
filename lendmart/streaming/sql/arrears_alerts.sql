-- The months that end three months of arrears in a row.
SELECT loan_id, snapshot_date, lag(snapshot_date, 2) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS since_date
FROM (SELECT DISTINCT loan_id, snapshot_date FROM silver_loans WHERE loan_id IS NOT NULL AND overdue_amt > 0)
QUALIFY since_date + INTERVAL 2 MONTH = snapshot_date
