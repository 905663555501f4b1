-- Each row that a run over all dates would store, with its null cells; `late` marks late ledger rows.
WITH cells AS (
    SELECT 'bronze' AS layer, 'clickstream' AS table_name, $date(snapshot_date) AS snapshot_date,
           [*COLUMNS(*)] AS texts, NULL::INTEGER AS label, false AS late
    FROM customer_clickstream
    UNION ALL
    SELECT 'bronze', 'attributes', $date(snapshot_date), [*COLUMNS(*)], NULL, false FROM customer_attributes
    UNION ALL
    SELECT 'bronze', 'financials', $date(snapshot_date), [*COLUMNS(*)], NULL, false FROM customer_financials
    UNION ALL
    SELECT 'bronze', 'loan_daily', $date(snapshot_date), [*COLUMNS(* EXCLUDE (delivery_id, received_at))],
           NULL, delivery_id IS NOT NULL
    FROM ledger_deliveries
    UNION ALL
    SELECT 'silver', 'clickstream', snapshot_date, [UNPACK(COLUMNS(*)::VARCHAR)], NULL, false FROM clean_clickstream
    UNION ALL
    SELECT 'silver', 'attributes', snapshot_date, [UNPACK(COLUMNS(*)::VARCHAR)], NULL, false FROM clean_attributes
    UNION ALL
    SELECT 'silver', 'financials', snapshot_date,
           [UNPACK(COLUMNS(* EXCLUDE (origin, delivery_id, received_at, file_name))::VARCHAR)], NULL, false
    FROM clean_financials
    WHERE origin = 'feed'
    UNION ALL
    SELECT 'silver', 'loan_daily', snapshot_date, [UNPACK(COLUMNS(* EXCLUDE (delivery_id, received_at))::VARCHAR)],
           NULL, delivery_id IS NOT NULL
    FROM clean_ledger
    UNION ALL
    SELECT 'gold', 'feature_store', snapshot_date, [UNPACK(COLUMNS(*)::VARCHAR)], NULL, false FROM joined_features
    UNION ALL
    SELECT 'gold', 'label_store', snapshot_date, [UNPACK(COLUMNS(* EXCLUDE (delivery_id))::VARCHAR)],
           label, delivery_id IS NOT NULL
    FROM standard_labels
)
SELECT * EXCLUDE (texts),
       len(list_filter(texts, lambda text: text IS NULL OR (layer = 'bronze' AND text = ''))) AS null_cells
FROM cells
