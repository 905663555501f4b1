-- The silver attributes.
SELECT * FROM clean_attributes WHERE $in_calendar(snapshot_date)
