-- The silver clickstream.
SELECT * FROM clean_clickstream WHERE $in_calendar(snapshot_date)
