-- The late ledger rows with their declared types.
SELECT * EXCLUDE (raw) FROM typed_ledger WHERE delivery_id IS NOT NULL
