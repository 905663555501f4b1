-- Loans and amounts per month and days-past-due bucket.
SELECT *, paid_amt / nullif(due_amt, 0) AS collection_rate,
       balance / nullif(sum(balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share
FROM (
    SELECT snapshot_date, $bucket(dpd) AS bucket, count(*) AS loans, sum(balance::DOUBLE) AS balance,
           sum(overdue_amt::DOUBLE) AS overdue_amt, sum(due_amt::DOUBLE) AS due_amt, sum(paid_amt::DOUBLE) AS paid_amt
    FROM validated_ledger
    GROUP BY ALL
)
