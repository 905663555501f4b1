-- Each loan with a summary of its customer's rows from before it started.
WITH loans AS (
    SELECT DISTINCT ON (loan_id) loan_id, customer_id, loan_start_date FROM validated_ledger ORDER BY snapshot_date
), records AS (
    SELECT start.customer_id, start.loan_start_date, count(DISTINCT past.loan_id) AS prior_loans,
           count(DISTINCT past.loan_id) FILTER (past.dpd >= 30) AS prior_late_loans,
           max(past.dpd) AS worst_prior_dpd, max(past.snapshot_date) FILTER (past.dpd >= 30) AS last_late_date,
           sum(past.paid_amt::DOUBLE) AS prior_paid
    FROM (SELECT DISTINCT customer_id, loan_start_date FROM loans) AS start
    JOIN validated_ledger AS past ON past.customer_id = start.customer_id AND past.snapshot_date < start.loan_start_date
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(prior_loans, 0) AS prior_loans, coalesce(prior_late_loans, 0) AS prior_late_loans,
                  coalesce(prior_paid, 0) AS prior_paid)
FROM loans
LEFT JOIN records USING (customer_id, loan_start_date)
