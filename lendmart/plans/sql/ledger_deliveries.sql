-- The ledger feed and its late rows together; only the late rows have a delivery_id.
SELECT * FROM loan_daily_late
UNION ALL BY NAME
SELECT * FROM loan_daily
