-- The attributes feed, of any date, by the rules of silver; `raw` is the row as delivered.
SELECT *, (ssn = 'None')::INTEGER AS no_ssn, coalesce(occupation = 'None', false)::INTEGER AS no_occupation
FROM (
    SELECT $text(customer_id) AS customer_id,
           $text(name) AS name,
           $int(replace(age, '_', '')) AS age,
           CASE WHEN regexp_full_match(ssn, '\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}') THEN ssn ELSE 'None' END AS ssn,
           CASE WHEN occupation = '_______' THEN 'None' ELSE $text(occupation) END AS occupation,
           $date(snapshot_date) AS snapshot_date,
           delivered AS raw
    FROM customer_attributes AS delivered
)
