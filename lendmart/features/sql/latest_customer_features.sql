-- Each customer's latest profile, latest financials and latest clickstream.
WITH profiles AS (
    SELECT DISTINCT ON (customer_id) customer_id, snapshot_date, age, occupation, no_ssn, no_occupation
    FROM validated_features
    ORDER BY snapshot_date DESC
), finances AS (
    SELECT DISTINCT ON (customer_id) snapshot_date AS financials_date,
           COLUMNS(lambda c: NOT starts_with(c, 'fe_') AND c NOT IN (
               'snapshot_date', 'name', 'age', 'ssn', 'occupation', 'no_ssn', 'no_occupation', 'copies'))
    FROM validated_features
    WHERE type_of_loan IS NOT NULL
    ORDER BY snapshot_date DESC
), clicks AS (
    SELECT DISTINCT ON (customer_id) customer_id, snapshot_date AS clickstream_date, COLUMNS('^fe_')
    FROM validated_features
    WHERE list_count([*COLUMNS('^fe_')]) > 0
    ORDER BY snapshot_date DESC
)
SELECT customer_id, snapshot_date, financials_date, clickstream_date,
       * EXCLUDE (customer_id, snapshot_date, financials_date, clickstream_date)
FROM profiles
LEFT JOIN finances USING (customer_id)
LEFT JOIN clicks USING (customer_id)
