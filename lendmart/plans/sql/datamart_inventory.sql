-- What a backfill of the standard calendar stores per table and month.
SELECT * EXCLUDE (late) FROM monthly_tallies WHERE NOT late AND $in_calendar(snapshot_date)
