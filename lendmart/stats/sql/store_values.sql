-- One row per feature store row and numeric feature; the value is null unless it is finite.
SELECT snapshot_date, feature, $finite(number) AS value
FROM (SELECT snapshot_date, COLUMNS(lambda c: c IN string_split('$numeric_features()', ', '))::DOUBLE
      FROM gold_feature_store)
UNPIVOT INCLUDE NULLS (number FOR feature IN ($numeric_features()))
