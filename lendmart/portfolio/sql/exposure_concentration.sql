-- Top shares, HHI and Gini of the customers' positive balances per month.
WITH shares AS (
    SELECT snapshot_date, balance, balance / sum(balance) OVER month AS share, count(*) OVER month AS n,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY balance) AS i
    FROM customer_exposure
    WHERE isfinite(balance) AND balance > 0
    WINDOW month AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, count(*) AS customers, sum(balance) AS total_balance, max(share) AS largest_share,
       sum(share) FILTER (i > n - ceil(n / 100)) AS top_percent_share, sum(share * share) AS hhi,
       sum((2 * i - n - 1) * share) / count(*) AS gini
FROM shares
GROUP BY snapshot_date
