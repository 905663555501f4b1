-- The labels beside their days past due.
SELECT loan_id, snapshot_date, dpd, coalesce(dpd >= 30, false)::INTEGER AS label FROM mob_filter
