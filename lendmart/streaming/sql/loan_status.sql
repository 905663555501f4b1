-- Each loan's standing at its latest date and its record over all dates.
SELECT loan_id, last_date, max(mob) FILTER (snapshot_date = last_date) AS mob,
       max(dpd) FILTER (snapshot_date = last_date) AS dpd, max(balance) FILTER (snapshot_date = last_date) AS balance,
       max(dpd) AS worst_dpd, count(DISTINCT snapshot_date)::INTEGER AS months_seen,
       (count(DISTINCT snapshot_date) FILTER (dpd >= 30))::INTEGER AS late_months
FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY loan_id) AS last_date FROM silver_loans WHERE loan_id IS NOT NULL)
GROUP BY loan_id, last_date
