-- Each observation at 6 months on book with a summary of the loan's rows up to it.
SELECT seen.loan_id, seen.customer_id, seen.snapshot_date, coalesce(seen.dpd >= 30, false)::INTEGER AS point_label,
       (count(*) FILTER (past.dpd >= 30) > 0)::INTEGER AS ever_label, max(past.dpd) AS worst_dpd,
       min(past.snapshot_date) FILTER (past.dpd >= 30) AS first_late_date, count(*) AS months_seen
FROM validated_ledger AS seen
JOIN validated_ledger AS past ON past.loan_id = seen.loan_id AND past.snapshot_date <= seen.snapshot_date
WHERE seen.mob = 6
GROUP BY ALL
