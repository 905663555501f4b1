-- The silver ledger.
SELECT * EXCLUDE (delivery_id, received_at)
FROM clean_ledger
WHERE delivery_id IS NULL AND $in_calendar(snapshot_date)
