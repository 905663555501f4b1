-- The definition of each label.
SELECT loan_id, snapshot_date, label_def FROM gold_label_store
