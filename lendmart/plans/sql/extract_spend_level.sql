-- Payment behaviours with their level of spending.
SELECT customer_id, snapshot_date, raw.payment_behaviour AS raw_payment_behaviour, payment_behaviour_spent
FROM traced_financials
WHERE origin = 'feed'
