-- Credit mixes before and after their placeholder is replaced.
SELECT customer_id, snapshot_date, raw.credit_mix AS raw_credit_mix, credit_mix
FROM traced_financials
WHERE origin = 'feed'
