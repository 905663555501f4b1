-- The runs of consecutive months with arrears.
WITH behind AS (
    SELECT * FROM validated_ledger WHERE overdue_amt > 0
), starts AS (
    SELECT loan_id, snapshot_date AS start_date
    FROM behind AS now
    WHERE NOT EXISTS (SELECT * FROM behind AS previous
                      WHERE previous.loan_id = now.loan_id
                        AND previous.snapshot_date + INTERVAL 1 MONTH = now.snapshot_date)
), episodes AS (
    SELECT behind.loan_id, start_date, max(snapshot_date) AS end_date, count(*)::INTEGER AS months,
           max(dpd) AS worst_dpd, max(overdue_amt) AS peak_overdue
    FROM behind
    ASOF JOIN starts ON starts.loan_id = behind.loan_id AND snapshot_date >= start_date
    GROUP BY ALL
)
SELECT episodes.loan_id, (row_number() OVER (PARTITION BY episodes.loan_id ORDER BY start_date))::INTEGER AS episode_no,
       start_date, end_date, months, worst_dpd, peak_overdue,
       CASE WHEN next.loan_id IS NOT NULL THEN 'cured' WHEN end_date = DATE '2024-12-01' THEN 'open'
            ELSE 'unobserved' END AS outcome
FROM episodes
LEFT JOIN validated_ledger AS next
    ON next.loan_id = episodes.loan_id AND next.snapshot_date = end_date + INTERVAL 1 MONTH
