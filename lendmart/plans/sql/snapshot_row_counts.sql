-- Each feed's rows per month.
SELECT table_name, snapshot_date, row_count FROM datamart_inventory WHERE layer = 'bronze'
