-- Labels at 30, 60 and 90 days past due for 3, 6, 9 and 12 months on book.
SELECT loan_id, customer_id, coalesce(dpd >= threshold, false)::INTEGER AS label,
       threshold || 'dpd_' || mob || 'mob' AS label_def, loan_start_date, snapshot_date
FROM (SELECT *, unnest([30, 60, 90]) AS threshold FROM silver_loans WHERE mob IN (3, 6, 9, 12))
