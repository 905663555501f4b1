-- The open loans of December 2024, moved twelve times by the overall roll rates.
WITH RECURSIVE states AS (
    SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'absent']) AS state
), seen AS (
    SELECT from_bucket, to_bucket, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_bucket) AS chance
    FROM roll_rates
    GROUP BY from_bucket, to_bucket
), chances AS (
    SELECT * FROM seen
    UNION ALL
    SELECT state, state, 1 FROM states WHERE state NOT IN (SELECT from_bucket FROM seen)
), open_loans AS (
    SELECT date_trunc('month', loan_start_date)::DATE AS cohort, $bucket(dpd) AS state, count(*)::DOUBLE AS loans
    FROM validated_ledger
    WHERE snapshot_date = DATE '2024-12-01' AND loan_start_date IS NOT NULL
    GROUP BY ALL
), projected(cohort, months_ahead, state, loans) AS (
    SELECT cohort, 0, state, loans FROM open_loans
    UNION ALL
    SELECT cohort, months_ahead + 1, to_bucket, sum(loans * chance)
    FROM projected
    JOIN chances ON from_bucket = state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT cohort, months_ahead, state, coalesce(loans, 0) AS expected_loans
FROM (SELECT DISTINCT cohort, months_ahead FROM projected WHERE months_ahead > 0)
JOIN states ON true
LEFT JOIN projected USING (cohort, months_ahead, state)
