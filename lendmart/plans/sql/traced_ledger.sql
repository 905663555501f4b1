-- All ledger deliveries, of any date, by the rules of silver; `raw` is the row as delivered.
WITH filled AS (
    SELECT raw, delivery_id, received_at, loan_id, customer_id, loan_start_date,
           coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
           coalesce(nullif(COLUMNS('_amt$|^balance$'), 'nan'::FLOAT), 0::FLOAT), snapshot_date
    FROM typed_ledger
), counted AS (
    SELECT *, installment_num AS mob,
           coalesce(try_cast(ceil(overdue_amt::DOUBLE / nullif(due_amt, 0)::DOUBLE) AS INTEGER), 0)
               AS installments_missed
    FROM filled
), dated AS (
    SELECT *, (snapshot_date - to_months(CASE WHEN installments_missed BETWEEN 1 AND 12000
                                              THEN installments_missed END))::DATE AS first_missed_date
    FROM counted
)
SELECT *, CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd
FROM dated
