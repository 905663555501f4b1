-- AUC by the rank-sum formula, and KS, per feature.
WITH ranked AS (
    SELECT feature, label,
           rank() OVER by_value + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank,
           sum(label) OVER by_value / nullif(sum(label) OVER (PARTITION BY feature), 0)
               - sum(1 - label) OVER by_value / nullif(sum(1 - label) OVER (PARTITION BY feature), 0) AS gap
    FROM labelled_values
    WHERE value IS NOT NULL
    WINDOW by_value AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads,
       (sum(mid_rank) FILTER (label = 1) - bads * (bads + 1) / 2) / nullif(goods * bads, 0) AS auc, max(abs(gap)) AS ks
FROM feature_names
LEFT JOIN ranked USING (feature)
GROUP BY feature
