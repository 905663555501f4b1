-- Arrears and installments with the first missed date.
SELECT loan_id, snapshot_date, raw.overdue_amt AS raw_overdue_amt, raw.due_amt AS raw_due_amt, first_missed_date
FROM traced_ledger
WHERE delivery_id IS NULL
