-- The ledger's numbers before and after they are read and filled.
SELECT loan_id, snapshot_date, raw.tenure AS raw_tenure, raw.installment_num AS raw_installment_num,
       raw.loan_amt AS raw_loan_amt, raw.due_amt AS raw_due_amt, raw.paid_amt AS raw_paid_amt,
       raw.overdue_amt AS raw_overdue_amt, raw.balance AS raw_balance, tenure, installment_num, loan_amt, due_amt,
       paid_amt, overdue_amt, balance
FROM traced_ledger
WHERE delivery_id IS NULL
