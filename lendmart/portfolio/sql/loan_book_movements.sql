-- Each month's loans beside those of the month before, by how they came, stayed or left.
WITH earlier AS (
    SELECT loan_id, (snapshot_date + INTERVAL 1 MONTH)::DATE AS snapshot_date, mob, tenure, balance,
           snapshot_date < max(snapshot_date) OVER (PARTITION BY loan_id) AS comes_back
    FROM validated_ledger
)
SELECT snapshot_date,
       CASE WHEN earlier.mob IS NOT NULL AND this.mob IS NOT NULL THEN 'continuing'
            WHEN this.mob = 0 THEN 'originated'
            WHEN this.mob IS NOT NULL THEN 'appeared'
            WHEN comes_back THEN 'gap'
            WHEN earlier.balance <= 0 THEN IF(earlier.mob < earlier.tenure, 'settled_early', 'matured')
            ELSE IF(earlier.mob >= earlier.tenure, 'unpaid_at_term', 'vanished') END AS movement,
       count(*) AS loans,
       coalesce(sum(earlier.balance::DOUBLE), 0) AS opening_balance,
       coalesce(sum(this.paid_amt::DOUBLE), 0) AS paid_amt,
       coalesce(sum(this.balance::DOUBLE), 0) AS closing_balance
FROM earlier
FULL JOIN validated_ledger AS this USING (loan_id, snapshot_date)
WHERE snapshot_date BETWEEN DATE '2023-02-01' AND DATE '2024-12-01'
GROUP BY ALL
