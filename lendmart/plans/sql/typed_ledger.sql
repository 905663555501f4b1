-- All ledger deliveries with their declared types; `raw` is the row as delivered.
SELECT * REPLACE (
    $text(loan_id) AS loan_id,
    $text(customer_id) AS customer_id,
    $date(loan_start_date) AS loan_start_date,
    $int(tenure) AS tenure,
    $int(installment_num) AS installment_num,
    $float(loan_amt) AS loan_amt,
    $float(due_amt) AS due_amt,
    $float(paid_amt) AS paid_amt,
    $float(overdue_amt) AS overdue_amt,
    $float(balance) AS balance,
    $date(snapshot_date) AS snapshot_date
), delivered AS raw
FROM ledger_deliveries AS delivered
