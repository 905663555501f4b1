-- Financials from the feed, the late deliveries and the branch exports, by the rules of silver.
-- `raw` is the row as delivered.
WITH delivered AS (
    SELECT 'feed' AS origin, * FROM customer_financials
    UNION ALL BY NAME
    SELECT 'late' AS origin, * FROM customer_financials_late
    UNION ALL BY NAME
    SELECT 'branch' AS origin, * FROM accepted_branch_rows
), typed AS (
    SELECT * REPLACE (
        $text(customer_id) AS customer_id,
        $float(replace(annual_income, '_', '')) AS annual_income,
        $float(monthly_inhand_salary) AS monthly_inhand_salary,
        $int(num_bank_accounts) AS num_bank_accounts,
        $int(num_credit_card) AS num_credit_card,
        $int(interest_rate) AS interest_rate,
        $int(replace(num_of_loan, '_', '')) AS num_of_loan,
        coalesce($text(type_of_loan), 'Not Specified') AS type_of_loan,
        $int(delay_from_due_date) AS delay_from_due_date,
        $int(num_of_delayed_payment) AS num_of_delayed_payment,
        CASE WHEN changed_credit_limit = '_' THEN 0 ELSE $float(changed_credit_limit) END AS changed_credit_limit,
        $float(num_credit_inquiries) AS num_credit_inquiries,
        CASE WHEN credit_mix = '_' THEN 'Unknown' ELSE $text(credit_mix) END AS credit_mix,
        $float(replace(outstanding_debt, '_', '')) AS outstanding_debt,
        $float(credit_utilization_ratio) AS credit_utilization_ratio,
        $text(credit_history_age) AS credit_history_age,
        $text(payment_of_min_amount) AS payment_of_min_amount,
        $float(total_emi_per_month) AS total_emi_per_month,
        $float(replace(amount_invested_monthly, '_', '')) AS amount_invested_monthly,
        $text(payment_behaviour) AS payment_behaviour,
        coalesce(nullif($float(monthly_balance), 'nan'::FLOAT), 0) AS monthly_balance,
        $date(snapshot_date) AS snapshot_date
    ),
    delivered AS raw,
    regexp_extract_all(credit_history_age, '\d+') AS numbers,
    strpos(payment_behaviour, '_spent_') AS marker,
    substr(payment_behaviour, strpos(payment_behaviour, '_spent_') + 7) AS after_marker
    FROM delivered
)
SELECT * EXCLUDE (numbers, marker, after_marker),
       contains(type_of_loan, 'Credit-Builder Loan') AS credit_builder_loan,
       contains(type_of_loan, 'Home Equity Loan') AS home_equity_loan,
       contains(type_of_loan, 'Mortgage Loan') AS mortgage_loan,
       contains(type_of_loan, 'Auto Loan') AS auto_loan,
       contains(type_of_loan, 'Personal Loan') AS personal_loan,
       contains(type_of_loan, 'Student Loan') AS student_loan,
       contains(type_of_loan, 'Payday Loan') AS payday_loan,
       contains(type_of_loan, 'Debt Consolidation Loan') AS debt_consolidation_loan,
       CASE WHEN NOT coalesce(contains(credit_history_age, 'and'), false) THEN 0
            WHEN len(numbers) = 2
            THEN try_cast(12 * try_cast(numbers[1] AS DOUBLE) + try_cast(numbers[2] AS DOUBLE) AS INTEGER)
       END AS credit_history_age_months,
       left(payment_behaviour, greatest(marker - 1, 0)) AS payment_behaviour_spent,
       CASE WHEN payment_behaviour IS NULL THEN NULL
            WHEN marker > 0 AND ends_with(after_marker, '_value_payments') THEN left(after_marker, -15)
            ELSE '' END AS payment_behaviour_value
FROM typed
