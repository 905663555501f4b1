-- One row per label that has features and numeric feature; the value is null unless it is finite.
SELECT label, feature, $finite(number) AS value
FROM (SELECT label, COLUMNS(lambda c: c IN string_split('$numeric_features()', ', '))::DOUBLE
      FROM labels_with_features WHERE feature_date IS NOT NULL)
UNPIVOT INCLUDE NULLS (number FOR feature IN ($numeric_features()))
