-- The true counts behind the estimates of distinct customers.
WITH seen AS (
    SELECT 'clickstream' AS source, customer_id, snapshot_date FROM silver_clickstream
    UNION ALL SELECT 'attributes', customer_id, snapshot_date FROM silver_attributes
    UNION ALL SELECT 'financials', customer_id, snapshot_date FROM silver_financials
    UNION ALL SELECT 'loan_daily', customer_id, snapshot_date FROM silver_loans
), slots AS (
    SELECT unnest(['clickstream', 'attributes', 'financials', 'loan_daily', 'any']) AS table_name, snapshot_date
    FROM calendar_months
)
SELECT table_name, slots.snapshot_date, count(*) FILTER (seen.snapshot_date = slots.snapshot_date) AS row_count,
       count(DISTINCT customer_id) FILTER (seen.snapshot_date = slots.snapshot_date) AS month_customers,
       count(DISTINCT customer_id) AS trailing_customers
FROM slots
LEFT JOIN seen
    ON table_name IN (source, 'any')
   AND seen.snapshot_date BETWEEN slots.snapshot_date - INTERVAL 11 MONTH AND slots.snapshot_date
GROUP BY ALL
