-- The loans of each cohort by whether the label store has them, and by the reason if it has not.
WITH loans AS (
    SELECT loan_id, date_trunc('month', min(loan_start_date))::DATE AS cohort, max(snapshot_date) AS last_seen,
           count(*) FILTER (mob < 6) AS rows_before, count(*) FILTER (mob > 6) AS rows_after,
           count(*) FILTER (dpd >= 30) > 0 AS late
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
)
SELECT cohort,
       CASE WHEN loan_id IN (SELECT loan_id FROM validated_ledger WHERE mob = 6) THEN 'labelled'
            WHEN loan_id IN (SELECT loan_id FROM gold_label_store WHERE loan_id IS NOT NULL) THEN 'quarantined'
            WHEN rows_before = 0 THEN 'too_old'
            WHEN rows_after > 0 THEN 'row_missing'
            WHEN last_seen = DATE '2024-12-01' THEN 'too_young'
            ELSE 'ended_early' END AS outcome,
       count(*) AS loans, count(*) FILTER (late) AS late_loans, count(*) FILTER (late) / count(*) AS late_rate
FROM loans
GROUP BY cohort, outcome
