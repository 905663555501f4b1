-- The label store.
SELECT * EXCLUDE (delivery_id) FROM standard_labels WHERE delivery_id IS NULL AND $in_calendar(snapshot_date)
