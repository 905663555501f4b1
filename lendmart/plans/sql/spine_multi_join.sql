-- Which tables each feature row matched.
SELECT profile.customer_id, profile.snapshot_date, finances.customer_id IS NOT NULL AS has_financials,
       clicks.customer_id IS NOT NULL AS has_clickstream
FROM silver_attributes AS profile
LEFT JOIN silver_financials AS finances
    ON finances.customer_id = profile.customer_id AND finances.snapshot_date = profile.snapshot_date
LEFT JOIN silver_clickstream AS clicks
    ON clicks.customer_id = profile.customer_id AND clicks.snapshot_date = profile.snapshot_date
