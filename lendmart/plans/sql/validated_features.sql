-- The feature store's keys that have a single version.
SELECT *
FROM (SELECT *, count(*) AS copies FROM gold_feature_store WHERE customer_id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY customer_id, snapshot_date) = 1
