-- The runs of absent months between a loan's rows.
WITH present AS (
    SELECT loan_id, snapshot_date, max(mob) AS mob FROM silver_loans WHERE loan_id IS NOT NULL GROUP BY ALL
)
SELECT before.loan_id, (before.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
       (after.snapshot_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', before.snapshot_date, after.snapshot_date) - 1)::INTEGER AS months_missing,
       before.mob AS mob_before, before.mob < 6 AND before.mob::BIGINT + months_missing >= 6 AS label_missed
FROM present AS before
ASOF JOIN present AS after ON after.loan_id = before.loan_id AND before.snapshot_date < after.snapshot_date
WHERE date_diff('month', before.snapshot_date, after.snapshot_date) > 1
