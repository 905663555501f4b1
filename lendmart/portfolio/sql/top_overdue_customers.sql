-- The hundred largest arrears of each month with the customer's latest profile.
WITH ranked AS (
    SELECT snapshot_date,
           (row_number() OVER (PARTITION BY snapshot_date ORDER BY overdue_amt DESC, customer_id))::INTEGER AS place,
           customer_id, overdue_amt, overdue_loans
    FROM (
        SELECT customer_id, snapshot_date, sum(overdue_amt::DOUBLE) AS overdue_amt, count(*) AS overdue_loans
        FROM validated_ledger
        WHERE customer_id IS NOT NULL AND overdue_amt > 0
        GROUP BY ALL
    )
)
SELECT ranked.*, known.occupation, known.credit_mix
FROM ranked
ASOF LEFT JOIN validated_features AS known
    ON known.customer_id = ranked.customer_id AND ranked.snapshot_date >= known.snapshot_date
WHERE place <= 100
