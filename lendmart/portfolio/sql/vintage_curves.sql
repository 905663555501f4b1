-- Late and ever-late loans per starting month and month on book.
WITH first_late AS (
    SELECT loan_id, min(snapshot_date) AS late_since FROM validated_ledger WHERE dpd >= 30 GROUP BY ALL
)
SELECT date_trunc('month', loan_start_date)::DATE AS cohort, mob, count(*) AS loans,
       count(*) FILTER (dpd >= 30) AS late_loans, count(*) FILTER (late_since <= snapshot_date) AS ever_late_loans,
       late_loans / loans AS late_rate, ever_late_loans / loans AS ever_late_rate, sum(balance::DOUBLE) AS balance,
       coalesce(sum(balance::DOUBLE) FILTER (dpd >= 30), 0) AS late_balance
FROM validated_ledger
LEFT JOIN first_late USING (loan_id)
WHERE loan_start_date IS NOT NULL
GROUP BY cohort, mob
