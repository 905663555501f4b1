-- The mean of each measure over a customer's rows of six calendar months.
SELECT anchor.customer_id, anchor.snapshot_date, count(DISTINCT past.snapshot_date)::INTEGER AS active_months,
       avg(COLUMNS('^(fe_\d+)$')) AS "\1_mean"
FROM (SELECT DISTINCT customer_id, snapshot_date FROM silver_clickstream) AS anchor
JOIN silver_clickstream AS past
    ON past.customer_id = anchor.customer_id
   AND past.snapshot_date BETWEEN anchor.snapshot_date - INTERVAL 5 MONTH AND anchor.snapshot_date
GROUP BY anchor.customer_id, anchor.snapshot_date
