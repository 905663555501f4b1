-- Installment numbers with their month on book.
SELECT loan_id, snapshot_date, raw.installment_num AS raw_installment_num, mob
FROM traced_ledger
WHERE delivery_id IS NULL
