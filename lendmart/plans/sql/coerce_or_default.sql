-- Monthly balances before and after they are read with a default.
SELECT customer_id, snapshot_date, raw.monthly_balance AS raw_monthly_balance, monthly_balance
FROM traced_financials
WHERE origin = 'feed'
