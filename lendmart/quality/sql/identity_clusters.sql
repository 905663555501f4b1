-- Each customer with the smallest customer id that a chain of shared SSNs leads to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, CASE WHEN ssn NOT IN ('None', '000-00-0000') THEN ssn END AS ssn
    FROM silver_attributes
    WHERE customer_id IS NOT NULL
), reached(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION
    SELECT reached.customer_id, sharer.customer_id
    FROM reached
    JOIN uses AS held ON held.customer_id = reached.other
    JOIN uses AS sharer ON sharer.ssn = held.ssn
), members AS (
    SELECT customer_id, min(other) AS cluster_id FROM reached GROUP BY ALL
), clusters AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size, count(DISTINCT ssn) AS cluster_ssns
    FROM members
    JOIN uses USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_id)
