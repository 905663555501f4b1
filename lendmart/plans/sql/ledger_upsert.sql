-- The silver ledger with each key's newest late row in place of its earlier rows.
SELECT * EXCLUDE (delivery_id, received_at), delivery_id
FROM clean_ledger
WHERE $in_calendar(snapshot_date) AND (delivery_id IS NULL OR loan_id IS NOT NULL)
QUALIFY rank() OVER (
    PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
