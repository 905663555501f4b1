-- The validated ledger per customer and month.
SELECT customer_id, snapshot_date, count(*) AS loans, count(*) FILTER (dpd >= 30) AS late_loans,
       sum(balance::DOUBLE) AS balance, sum(overdue_amt::DOUBLE) AS overdue_amt, max(dpd) AS worst_dpd,
       first(loan_id ORDER BY dpd DESC, loan_id) FILTER (dpd IS NOT NULL) AS worst_loan_id,
       CASE WHEN late_loans > 0 THEN coalesce(sum(balance::DOUBLE) FILTER (dpd < 30 OR dpd IS NULL), 0)
            ELSE 0 END AS cross_default_balance
FROM validated_ledger
WHERE customer_id IS NOT NULL
GROUP BY customer_id, snapshot_date
