-- Loan lists before and after the missing ones are filled.
SELECT customer_id, snapshot_date, raw.type_of_loan AS raw_type_of_loan, type_of_loan
FROM traced_financials
WHERE origin = 'feed'
