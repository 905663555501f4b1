-- The labels of 2023 under the standard definition and those of 2024 at 60 days and 9 months.
SELECT * FROM gold_label_store WHERE year(snapshot_date) = 2023
UNION ALL
SELECT loan_id, customer_id, coalesce(dpd >= 60, false)::INTEGER, '60dpd_9mob', loan_start_date, snapshot_date
FROM silver_loans
WHERE mob = 9 AND year(snapshot_date) = 2024
