-- The labels of the feed and its late rows together; `rerun` marks the months that have a late row.
SELECT * EXCLUDE (delivery_id),
       snapshot_date IN (SELECT snapshot_date FROM enforce_schema WHERE snapshot_date IS NOT NULL) AS rerun
FROM standard_labels
WHERE $in_calendar(snapshot_date)
