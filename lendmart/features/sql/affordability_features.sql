-- Debt ratios, their change since the customer's last ratio, and their percentile within the month.
WITH ratios AS (
    SELECT customer_id, snapshot_date,
           CASE WHEN annual_income > 0 THEN $finite(outstanding_debt) / $finite(annual_income) END AS debt_to_income,
           CASE WHEN monthly_inhand_salary > 0
                THEN $finite(total_emi_per_month) / $finite(monthly_inhand_salary) END AS emi_to_salary
    FROM validated_features
)
SELECT now.*, previous.snapshot_date AS previous_date,
       now.debt_to_income - previous.debt_to_income AS debt_to_income_change,
       CASE WHEN now.debt_to_income IS NOT NULL THEN cume_dist() OVER (
           PARTITION BY now.snapshot_date, now.debt_to_income IS NULL ORDER BY now.debt_to_income)
       END AS debt_percentile
FROM ratios AS now
ASOF LEFT JOIN (SELECT * FROM ratios WHERE debt_to_income IS NOT NULL) AS previous
    ON previous.customer_id = now.customer_id AND now.snapshot_date > previous.snapshot_date
