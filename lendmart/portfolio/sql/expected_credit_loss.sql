-- The provision for each loan of December 2024; chances of default are built up month by month.
-- They no longer change after 2,000 months, so longer horizons take that value here.
WITH RECURSIVE followed AS (
    SELECT snapshot_date, mob, tenure, $bucket(dpd) AS from_bucket,
           lead(snapshot_date) OVER by_loan AS next_date, lead(from_bucket) OVER by_loan AS next_bucket
    FROM validated_ledger
    WINDOW by_loan AS (PARTITION BY loan_id ORDER BY snapshot_date)
), moves AS (
    SELECT from_bucket, coalesce(next_bucket, 'absent') AS to_bucket,
           count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS chance
    FROM followed
    WHERE from_bucket <> '90+' AND snapshot_date < DATE '2024-12-01'
      AND (next_date = snapshot_date + INTERVAL 1 MONTH OR (next_date IS NULL AND mob < tenure))
    GROUP BY from_bucket, to_bucket
    UNION ALL
    SELECT '90+', '90+', 1
), defaulting(bucket, horizon, default_chance) AS (
    SELECT '90+', 0, 1::DOUBLE
    UNION ALL
    SELECT from_bucket, horizon + 1, sum(chance * default_chance)
    FROM defaulting
    JOIN moves ON to_bucket = bucket
    WHERE horizon < (SELECT least(max(tenure::BIGINT - mob) + 3, 2000) FROM validated_ledger) OR horizon < 12
    GROUP BY ALL
), open_loans AS (
    SELECT loan_id, customer_id, $bucket(dpd) AS bucket,
           CASE WHEN bucket IN ('current', '1-29') THEN 1 WHEN bucket = '90+' THEN 3 ELSE 2 END AS stage,
           greatest(least(tenure::BIGINT - mob, CASE stage WHEN 1 THEN 12 END), 3) AS horizon,
           tenure::BIGINT - mob > 600 AS implausible_term,
           CASE WHEN balance > 0 AND isfinite(balance) THEN balance::DOUBLE ELSE 0 END AS exposure
    FROM validated_ledger
    WHERE snapshot_date = DATE '2024-12-01'
)
SELECT open_loans.*, coalesce(default_chance, 0) AS default_chance,
       exposure * coalesce(default_chance, 0) * 0.6 AS expected_loss
FROM open_loans
LEFT JOIN defaulting ON defaulting.bucket = open_loans.bucket AND defaulting.horizon = least(open_loans.horizon, 2000)
