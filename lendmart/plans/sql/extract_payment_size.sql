-- Payment behaviours with their size of payments.
SELECT customer_id, snapshot_date, raw.payment_behaviour AS raw_payment_behaviour, payment_behaviour_value
FROM traced_financials
WHERE origin = 'feed'
