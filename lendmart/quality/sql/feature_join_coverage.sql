-- Matches, orphans and the size of the feature store per month.
WITH counted AS (
    SELECT snapshot_date, 'attribute_rows' AS measure FROM silver_attributes
    UNION ALL
    SELECT snapshot_date, 'with_financials'
    FROM silver_attributes SEMI JOIN silver_financials USING (customer_id, snapshot_date)
    UNION ALL
    SELECT snapshot_date, 'with_clickstream'
    FROM silver_attributes SEMI JOIN silver_clickstream USING (customer_id, snapshot_date)
    UNION ALL
    SELECT snapshot_date, 'with_both'
    FROM silver_attributes
    SEMI JOIN silver_financials USING (customer_id, snapshot_date)
    SEMI JOIN silver_clickstream USING (customer_id, snapshot_date)
    UNION ALL
    SELECT snapshot_date, 'store_rows' FROM gold_feature_store
    UNION ALL
    SELECT snapshot_date, 'orphan_financials'
    FROM silver_financials ANTI JOIN silver_attributes USING (customer_id, snapshot_date)
    UNION ALL
    SELECT snapshot_date, 'orphan_clickstream'
    FROM silver_clickstream ANTI JOIN silver_attributes USING (customer_id, snapshot_date)
)
SELECT snapshot_date,
       count(*) FILTER (measure = 'attribute_rows') AS attribute_rows,
       count(*) FILTER (measure = 'with_financials') AS with_financials,
       count(*) FILTER (measure = 'with_clickstream') AS with_clickstream,
       count(*) FILTER (measure = 'with_both') AS with_both,
       count(*) FILTER (measure = 'store_rows') AS store_rows,
       count(*) FILTER (measure = 'orphan_financials') AS orphan_financials,
       count(*) FILTER (measure = 'orphan_clickstream') AS orphan_clickstream
FROM calendar_months
LEFT JOIN counted USING (snapshot_date)
GROUP BY ALL
