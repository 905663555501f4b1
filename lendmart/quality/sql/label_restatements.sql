-- The labels that differ between the silver ledger and the ledger with its late rows merged.
WITH old AS (
    SELECT loan_id, snapshot_date, max(label) AS old_label FROM gold_label_store WHERE loan_id IS NOT NULL GROUP BY ALL
), new AS (
    SELECT loan_id, snapshot_date, max(coalesce(dpd >= 30, false)::INTEGER) FILTER (mob = 6) AS new_label,
           max(delivery_id) AS delivery_id
    FROM ledger_upsert
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
)
SELECT loan_id, snapshot_date, old_label, new_label,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'flipped' END AS change_type,
       delivery_id
FROM old
FULL JOIN new USING (loan_id, snapshot_date)
WHERE old_label IS DISTINCT FROM new_label
