-- Moves between buckets from each month to the next.
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate
FROM (
    SELECT now.snapshot_date, $bucket(now.dpd) AS from_bucket,
           CASE WHEN next.loan_id IS NULL THEN 'absent' ELSE $bucket(next.dpd) END AS to_bucket,
           count(*) AS loans, sum(now.balance::DOUBLE) AS balance
    FROM validated_ledger AS now
    LEFT JOIN validated_ledger AS next
        ON next.loan_id = now.loan_id AND next.snapshot_date = now.snapshot_date + INTERVAL 1 MONTH
    WHERE now.snapshot_date <= DATE '2024-11-01'
    GROUP BY ALL
)
