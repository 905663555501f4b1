-- The silver financials.
SELECT * EXCLUDE (origin, delivery_id, received_at, file_name)
FROM clean_financials
WHERE origin = 'feed' AND $in_calendar(snapshot_date)
