-- The first month, from its due date on, by which the payments cover each installment.
WITH cents AS (
    SELECT loan_id, snapshot_date,
           CASE WHEN due_amt >= 0 AND due_amt < 1e9 THEN round(due_amt::DOUBLE * 100) ELSE 0 END::BIGINT AS due_cents,
           CASE WHEN paid_amt >= 0 AND paid_amt < 1e9 THEN round(paid_amt::DOUBLE * 100) ELSE 0 END::BIGINT AS paid_cents
    FROM validated_ledger
), totals AS (
    SELECT *, sum(due_cents) OVER so_far AS owed, sum(paid_cents) OVER so_far AS paid,
           sum(paid_cents) OVER (PARTITION BY loan_id) AS paid_in_all
    FROM cents
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
SELECT due.loan_id, due.snapshot_date AS due_date, due.due_cents, min(later.snapshot_date) AS settled_date,
       (settled_date - due_date)::INTEGER AS days_late,
       least(due.due_cents, greatest(due.owed - due.paid_in_all, 0))::BIGINT AS unpaid_cents
FROM totals AS due
LEFT JOIN totals AS later
    ON later.loan_id = due.loan_id AND later.snapshot_date >= due.snapshot_date AND later.paid >= due.owed
WHERE due.due_cents > 0
GROUP BY due.loan_id, due.snapshot_date, due.due_cents, due.owed, due.paid_in_all
