-- The numeric features.
SELECT unnest(string_split('$numeric_features()', ', ')) AS feature
