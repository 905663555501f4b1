-- The keys with more than one row in a silver table.
WITH versions AS (
    SELECT 'clickstream' AS table_name, customer_id AS entity_id, snapshot_date, copies
    FROM (SELECT *, count(*) AS copies FROM silver_clickstream GROUP BY ALL)
    UNION ALL
    SELECT 'attributes', customer_id, snapshot_date, copies
    FROM (SELECT *, count(*) AS copies FROM silver_attributes GROUP BY ALL)
    UNION ALL
    SELECT 'financials', customer_id, snapshot_date, copies
    FROM (SELECT *, count(*) AS copies FROM silver_financials GROUP BY ALL)
    UNION ALL
    SELECT 'loan_daily', loan_id, snapshot_date, copies
    FROM (SELECT *, count(*) AS copies FROM silver_loans GROUP BY ALL)
)
SELECT table_name, entity_id, snapshot_date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM versions
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
