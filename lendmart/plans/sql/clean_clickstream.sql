-- The clickstream feed, of any date, by the rules of silver.
SELECT $int(COLUMNS('^fe_')), $text(customer_id) AS customer_id, $date(snapshot_date) AS snapshot_date
FROM customer_clickstream
