-- The feature store with each key's newest late financials in place of its earlier ones.
WITH merged AS (
    SELECT * EXCLUDE (origin, received_at, file_name)
    FROM clean_financials
    WHERE origin <> 'branch'
    QUALIFY rank() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (delivery_id), delivery_id
FROM silver_attributes
LEFT JOIN merged USING (customer_id, snapshot_date)
LEFT JOIN silver_clickstream USING (customer_id, snapshot_date)
