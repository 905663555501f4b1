-- The data lines of the branch exports in the financials columns.
SELECT file_name,
       $text(fields[list_position(names, 'customer_id')]) AS customer_id,
       $text(fields[list_position(names, 'annual_income')]) AS annual_income,
       $text(fields[list_position(names, 'monthly_inhand_salary')]) AS monthly_inhand_salary,
       $text(fields[list_position(names, 'num_bank_accounts')]) AS num_bank_accounts,
       $text(fields[list_position(names, 'num_credit_card')]) AS num_credit_card,
       $text(fields[list_position(names, 'interest_rate')]) AS interest_rate,
       $text(fields[list_position(names, 'num_of_loan')]) AS num_of_loan,
       $text(fields[list_position(names, 'type_of_loan')]) AS type_of_loan,
       $text(fields[list_position(names, 'delay_from_due_date')]) AS delay_from_due_date,
       $text(fields[list_position(names, 'num_of_delayed_payment')]) AS num_of_delayed_payment,
       $text(fields[list_position(names, 'changed_credit_limit')]) AS changed_credit_limit,
       $text(fields[list_position(names, 'num_credit_inquiries')]) AS num_credit_inquiries,
       $text(fields[list_position(names, 'credit_mix')]) AS credit_mix,
       $text(fields[list_position(names, 'outstanding_debt')]) AS outstanding_debt,
       $text(fields[list_position(names, 'credit_utilization_ratio')]) AS credit_utilization_ratio,
       $text(fields[list_position(names, 'credit_history_age')]) AS credit_history_age,
       $text(fields[list_position(names, 'payment_of_min_amount')]) AS payment_of_min_amount,
       $text(fields[list_position(names, 'total_emi_per_month')]) AS total_emi_per_month,
       $text(fields[list_position(names, 'amount_invested_monthly')]) AS amount_invested_monthly,
       $text(fields[list_position(names, 'payment_behaviour')]) AS payment_behaviour,
       $text(fields[list_position(names, 'monthly_balance')]) AS monthly_balance,
       $text(fields[list_position(names, 'snapshot_date')]) AS snapshot_date,
       malformed
FROM split_branch_lines
WHERE line_no <> 1
