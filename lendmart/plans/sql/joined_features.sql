-- The three customer feeds, of any date, cleaned and joined.
SELECT * EXCLUDE (origin, delivery_id, received_at, file_name)
FROM clean_attributes
LEFT JOIN (SELECT * FROM clean_financials WHERE origin = 'feed') USING (customer_id, snapshot_date)
LEFT JOIN clean_clickstream USING (customer_id, snapshot_date)
