-- Labels at 30 days past due and 6 months on book, for all ledger deliveries of any date.
SELECT loan_id, customer_id, coalesce(dpd >= 30, false)::INTEGER AS label, '30dpd_6mob' AS label_def,
       loan_start_date, snapshot_date, delivery_id
FROM clean_ledger
WHERE mob = 6
