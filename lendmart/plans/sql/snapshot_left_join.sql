-- The silver attributes with their financials.
SELECT * FROM silver_attributes LEFT JOIN silver_financials USING (customer_id, snapshot_date)
