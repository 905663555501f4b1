-- Default rates of the borrowers who held each pair of loan types.
WITH financed AS (
    SELECT * FROM labels_with_features WHERE type_of_loan IS NOT NULL
), types AS (
    SELECT unnest(['credit_builder_loan', 'home_equity_loan', 'mortgage_loan', 'auto_loan', 'personal_loan',
                   'student_loan', 'payday_loan', 'debt_consolidation_loan']) AS loan_type
), held AS (
    SELECT loan_id, snapshot_date, label, loan_type
    FROM financed UNPIVOT (flag FOR loan_type IN (
        credit_builder_loan, home_equity_loan, mortgage_loan, auto_loan, personal_loan, student_loan, payday_loan,
        debt_consolidation_loan))
    WHERE flag
), pairs AS (
    SELECT a.loan_type AS type_a, b.loan_type AS type_b, a.label
    FROM held AS a
    JOIN held AS b USING (loan_id, snapshot_date)
)
SELECT a.loan_type AS type_a, b.loan_type AS type_b, count(label) AS loans, count(*) FILTER (label = 1) AS defaults,
       avg(label) AS default_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM financed) AS lift
FROM types AS a
JOIN types AS b ON a.loan_type <= b.loan_type
LEFT JOIN pairs ON pairs.type_a = a.loan_type AND pairs.type_b = b.loan_type
GROUP BY a.loan_type, b.loan_type
