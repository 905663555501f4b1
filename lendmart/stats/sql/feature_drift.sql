-- The population stability index of each month of 2024 against 2023, over the deciles of 2023.
WITH sorted AS (
    SELECT feature, list(value ORDER BY value) AS ascending
    FROM store_values
    WHERE year(snapshot_date) = 2023 AND value IS NOT NULL
    GROUP BY ALL
), edges AS (
    SELECT feature,
           coalesce(list_distinct(list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10])), [])
               AS edges
    FROM feature_names
    LEFT JOIN sorted USING (feature)
), binned AS (
    SELECT feature, snapshot_date,
           CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(edges, lambda edge: edge < value)) END AS bin
    FROM store_values
    JOIN edges USING (feature)
), slots AS (
    SELECT feature, snapshot_date, len(edges) + 2 AS bins, unnest(range(-1, len(edges) + 1)) AS bin
    FROM (SELECT DISTINCT feature, snapshot_date FROM binned WHERE year(snapshot_date) = 2024)
    JOIN edges USING (feature)
), shares AS (
    SELECT feature, snapshot_date, bins,
           (coalesce(now, 0) + 0.5) / (sum(coalesce(now, 0)) OVER month + 0.5 * bins) AS m,
           (coalesce(before, 0) + 0.5) / (sum(coalesce(before, 0)) OVER month + 0.5 * bins) AS b
    FROM slots
    LEFT JOIN (SELECT feature, snapshot_date, bin, count(*) AS now FROM binned GROUP BY ALL)
        USING (feature, snapshot_date, bin)
    LEFT JOIN (SELECT feature, bin, count(*) AS before FROM binned WHERE year(snapshot_date) = 2023 GROUP BY ALL)
        USING (feature, bin)
    WINDOW month AS (PARTITION BY feature, snapshot_date)
)
SELECT feature, snapshot_date, bins::INTEGER AS bins, sum((m - b) * ln(m / b)) AS psi FROM shares GROUP BY ALL
