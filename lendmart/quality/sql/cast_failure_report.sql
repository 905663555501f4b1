-- Missing, repaired and lost values per typed column and month.
WITH cells AS (
    SELECT 'clickstream' AS table_name, snapshot_date, column_name, cell
    FROM customer_clickstream UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^fe_')))
    UNION ALL
    SELECT 'attributes', snapshot_date, 'age', age FROM customer_attributes
    UNION ALL
    SELECT 'financials', snapshot_date, column_name, cell
    FROM customer_financials UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (
        customer_id, type_of_loan, credit_mix, credit_history_age, payment_of_min_amount, payment_behaviour,
        snapshot_date))))
    UNION ALL
    SELECT 'loan_daily', snapshot_date, column_name, cell
    FROM loan_daily UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (
        loan_id, customer_id, snapshot_date))))
), repaired AS (
    SELECT table_name, column_name, $date(snapshot_date) AS snapshot_date, $text(cell) AS cell,
           CASE WHEN column_name IN ('age', 'annual_income', 'num_of_loan', 'outstanding_debt',
                                     'amount_invested_monthly') THEN replace(cell, '_', '')
                WHEN column_name = 'changed_credit_limit' AND cell = '_' THEN '0'
                ELSE cell END AS mended,
           CASE WHEN column_name = 'loan_start_date' THEN 'date'
                WHEN starts_with(column_name, 'fe_') OR column_name IN (
                    'age', 'num_bank_accounts', 'num_credit_card', 'interest_rate', 'num_of_loan',
                    'delay_from_due_date', 'num_of_delayed_payment', 'tenure', 'installment_num') THEN 'int'
                ELSE 'float' END AS kind
    FROM cells
), judged AS (
    SELECT *,
           CASE kind WHEN 'date' THEN $date(cell) IS NOT NULL WHEN 'int' THEN $int(cell) IS NOT NULL
                     ELSE $float(cell) IS NOT NULL END AS readable,
           CASE kind WHEN 'date' THEN $date(mended) IS NOT NULL WHEN 'int' THEN $int(mended) IS NOT NULL
                     ELSE $float(mended) IS NOT NULL END AS readable_mended
    FROM repaired
    WHERE $in_calendar(snapshot_date)
)
SELECT table_name, column_name, snapshot_date, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS missing,
       count(cell) FILTER (NOT readable AND readable_mended) AS repaired,
       count(cell) FILTER (NOT readable_mended) AS lost
FROM judged
GROUP BY ALL
