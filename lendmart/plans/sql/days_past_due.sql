-- Arrears and installments with the days past due.
SELECT loan_id, snapshot_date, raw.overdue_amt AS raw_overdue_amt, raw.due_amt AS raw_due_amt, dpd
FROM traced_ledger
WHERE delivery_id IS NULL
