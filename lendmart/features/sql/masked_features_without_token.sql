-- The masked feature store except for its token, which depends on a secret.
SELECT * EXCLUDE (name, ssn), CASE WHEN no_ssn = 0 THEN '***-**-' || right(ssn, 4) END AS ssn_masked
FROM gold_feature_store
