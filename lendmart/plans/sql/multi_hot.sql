-- Loan lists with their flags.
SELECT customer_id, snapshot_date, raw.type_of_loan AS raw_type_of_loan, credit_builder_loan, home_equity_loan,
       mortgage_loan, auto_loan, personal_loan, student_loan, payday_loan, debt_consolidation_loan
FROM traced_financials
WHERE origin = 'feed'
