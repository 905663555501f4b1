-- What the gold layer stores per table and month.
SELECT * EXCLUDE (layer) FROM datamart_inventory WHERE layer = 'gold'
