-- Default rates by occupation, credit mix and spending level, with all subtotals.
SELECT grouping(job, mix, spent)::INTEGER AS rolled_up, coalesce(job, '(all)') AS occupation,
       coalesce(mix, '(all)') AS credit_mix, coalesce(spent, '(all)') AS payment_behaviour_spent,
       count(*) AS loans, count(*) FILTER (label = 1) AS defaults, avg(label) AS default_rate
FROM (
    SELECT coalesce(occupation, '(missing)') AS job, coalesce(credit_mix, '(missing)') AS mix,
           coalesce(payment_behaviour_spent, '(missing)') AS spent, label
    FROM labels_with_features
)
GROUP BY CUBE (job, mix, spent)
HAVING count(*) > 0
