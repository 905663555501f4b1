-- Credit limit changes before and after their placeholder becomes 0.
SELECT customer_id, snapshot_date, raw.changed_credit_limit AS raw_changed_credit_limit, changed_credit_limit
FROM traced_financials
WHERE origin = 'feed'
