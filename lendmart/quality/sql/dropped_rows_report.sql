-- Raw rows and their distinct customers per feed and outcome.
WITH raw AS (
    SELECT 'clickstream' AS table_name, customer_id, snapshot_date FROM customer_clickstream
    UNION ALL SELECT 'attributes', customer_id, snapshot_date FROM customer_attributes
    UNION ALL SELECT 'financials', customer_id, snapshot_date FROM customer_financials
    UNION ALL SELECT 'loan_daily', customer_id, snapshot_date FROM loan_daily
), judged AS (
    SELECT table_name, $text(customer_id) AS customer, $date(snapshot_date) AS read_date,
           CASE WHEN $text(snapshot_date) IS NULL THEN 'null_date'
                WHEN read_date IS NULL THEN 'unreadable_date'
                WHEN year(read_date) NOT IN (2023, 2024) THEN 'out_of_range'
                WHEN day(read_date) <> 1 THEN 'mid_month'
                ELSE 'kept' END AS outcome,
           1 AS one
    FROM raw
), slots AS (
    SELECT table_name, unnest(['null_date', 'unreadable_date', 'out_of_range', 'mid_month', 'kept']) AS outcome
    FROM unnest(['clickstream', 'attributes', 'financials', 'loan_daily']) AS tables(table_name)
)
SELECT table_name, outcome, count(one) AS row_count, count(DISTINCT customer) AS customers
FROM slots
LEFT JOIN judged USING (table_name, outcome)
GROUP BY ALL
