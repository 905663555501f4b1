-- The accepted branch rows by the rules of silver.
SELECT file_name, * EXCLUDE (origin, delivery_id, received_at, file_name)
FROM clean_financials
WHERE origin = 'branch' AND $in_calendar(snapshot_date)
