-- The month starts from the ledger's first date to its last.
SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH))::DATE
    AS snapshot_date
FROM typed_ledger
WHERE delivery_id IS NULL
