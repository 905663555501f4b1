-- Credit history ages as text and in months.
SELECT customer_id, snapshot_date, raw.credit_history_age AS raw_credit_history_age, credit_history_age_months
FROM traced_financials
WHERE origin = 'feed'
