-- The late rows of both feeds per UTC day of arrival.
WITH arrived AS (
    SELECT 'loan_daily' AS table_name, received_at, snapshot_date FROM loan_daily_late
    UNION ALL
    SELECT 'financials', received_at, snapshot_date FROM customer_financials_late
)
SELECT table_name, received_day, count(*) AS deliveries, count(*) - count(dated) AS undated,
       avg(received_day - dated) AS mean_lag_days, min(dated) AS oldest_snapshot
FROM (SELECT table_name, make_timestamp(epoch_us(received_at))::DATE AS received_day, $date(snapshot_date) AS dated
      FROM arrived)
GROUP BY ALL
