-- Numbers before and after their underscores are removed.
SELECT customer_id, snapshot_date, raw.annual_income AS raw_annual_income, raw.num_of_loan AS raw_num_of_loan,
       raw.outstanding_debt AS raw_outstanding_debt, raw.amount_invested_monthly AS raw_amount_invested_monthly,
       annual_income, num_of_loan, outstanding_debt, amount_invested_monthly
FROM traced_financials
WHERE origin = 'feed'
