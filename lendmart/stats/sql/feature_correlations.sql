-- Pearson's coefficient of each pair of features over the validated rows that have both.
WITH cells AS (
    SELECT customer_id, snapshot_date, feature, value
    FROM (SELECT customer_id, snapshot_date, COLUMNS(lambda c: c IN string_split('$numeric_features()', ', '))::DOUBLE
          FROM validated_features)
    UNPIVOT (value FOR feature IN ($numeric_features()))
    WHERE isfinite(value)
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
               AS correlation
    FROM cells AS a
    JOIN cells AS b ON a.customer_id = b.customer_id AND a.snapshot_date = b.snapshot_date AND a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM feature_names AS a
JOIN feature_names AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
