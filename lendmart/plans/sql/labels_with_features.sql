-- Each validated label with its customer's latest features on or before the loan's start.
SELECT loan.loan_id, loan.customer_id, coalesce(loan.dpd >= 30, false)::INTEGER AS label,
       '30dpd_6mob' AS label_def, loan.loan_start_date, loan.snapshot_date, known.snapshot_date AS feature_date,
       known.* EXCLUDE (customer_id, snapshot_date, name, ssn, copies)
FROM validated_ledger AS loan
LEFT JOIN validated_features AS known
    ON known.customer_id = loan.customer_id AND known.snapshot_date <= loan.loan_start_date
WHERE loan.mob = 6
QUALIFY row_number() OVER (PARTITION BY loan.loan_id, loan.snapshot_date ORDER BY known.snapshot_date DESC) = 1
