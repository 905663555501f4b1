-- The runs of snapshots in which a customer's name, SSN and occupation stay the same.
WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT customer_id, snapshot_date, name, ssn, occupation
          FROM silver_attributes WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id, snapshot_date) = 1
), runs AS (
    SELECT customer_id, name, ssn, occupation, min(snapshot_date) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
                  - row_number() OVER (PARTITION BY customer_id, name, ssn, occupation ORDER BY snapshot_date) AS run
        FROM states
    )
    GROUP BY customer_id, name, ssn, occupation, run
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version, name, ssn, occupation, valid_from,
       lead(valid_from) OVER in_order AS valid_to, snapshots
FROM runs
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
