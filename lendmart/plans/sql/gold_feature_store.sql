-- The feature store.
SELECT * FROM joined_features WHERE $in_calendar(snapshot_date)
