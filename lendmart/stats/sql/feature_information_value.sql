-- Goods, bads and weight of evidence per decile bin, and each feature's information value.
WITH edges AS (
    SELECT feature,
           list_sort(list_distinct(list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10])))
               AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ascending FROM labelled_values WHERE value IS NOT NULL GROUP BY ALL)
), counted AS (
    SELECT feature,
           CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(edges, lambda edge: edge < value)) END::INTEGER AS bin,
           list_min(list_filter(edges, lambda edge: edge >= value)) AS upper_edge,
           count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads
    FROM labelled_values
    LEFT JOIN edges USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, (goods + 0.5) / nullif(sum(goods) OVER (PARTITION BY feature), 0) AS g,
           (bads + 0.5) / nullif(sum(bads) OVER (PARTITION BY feature), 0) AS b
    FROM counted
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
