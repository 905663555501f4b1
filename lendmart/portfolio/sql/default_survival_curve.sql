-- The Kaplan-Meier curve of reaching 90 days past due, per tenure.
WITH exits AS (
    SELECT max(tenure) AS tenure, coalesce(min(mob) FILTER (dpd >= 90), max(mob)) AS mob,
           count(*) FILTER (dpd >= 90) > 0 AS defaulted
    FROM validated_ledger
    GROUP BY loan_id
), steps AS (
    SELECT tenure, mob, (sum(count(*)) OVER (PARTITION BY tenure ORDER BY mob DESC))::BIGINT AS at_risk,
           count(*) FILTER (defaulted) AS defaults, count(*) FILTER (NOT defaulted) AS censored
    FROM exits
    GROUP BY tenure, mob
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY tenure ORDER BY mob) AS survival FROM steps
