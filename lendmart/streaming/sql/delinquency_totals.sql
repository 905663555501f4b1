-- The different ledger rows per month and days-past-due bucket.
SELECT snapshot_date, $bucket(dpd) AS bucket, count(*) AS row_count, sum(balance::DOUBLE) AS balance,
       sum(overdue_amt::DOUBLE) AS overdue_amt
FROM (SELECT DISTINCT * FROM silver_loans)
GROUP BY ALL
