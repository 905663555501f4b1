-- What a datamart stores per table and month once all late ledger rows and financials are merged.
WITH merged_financials AS (
    SELECT * EXCLUDE (origin, delivery_id, received_at, file_name)
    FROM (SELECT * FROM clean_financials WHERE origin = 'feed' OR (origin = 'late' AND customer_id IS NOT NULL))
    WHERE $in_calendar(snapshot_date)
    QUALIFY rank() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
), cells AS (
    SELECT 'silver' AS layer, 'financials' AS table_name, snapshot_date, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
           NULL::INTEGER AS label
    FROM merged_financials
    UNION ALL
    SELECT 'silver', 'loan_daily', snapshot_date, [UNPACK(COLUMNS(* EXCLUDE (delivery_id))::VARCHAR)], NULL
    FROM ledger_upsert
    UNION ALL
    SELECT 'gold', 'feature_store', snapshot_date, [UNPACK(COLUMNS(* EXCLUDE (delivery_id))::VARCHAR)], NULL
    FROM feature_store_refresh
    UNION ALL
    SELECT 'gold', 'label_store', snapshot_date, [loan_id, customer_id, loan_start_date::VARCHAR],
           coalesce(dpd >= 30, false)::INTEGER
    FROM ledger_upsert
    WHERE mob = 6
), is_changed AS (
    SELECT *, layer = 'gold' OR (layer = 'silver' AND table_name IN ('financials', 'loan_daily')) AS changed
    FROM datamart_inventory
)
SELECT * EXCLUDE (changed) FROM is_changed WHERE NOT changed
UNION ALL
SELECT layer, table_name, snapshot_date, count(texts), coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT,
       CASE WHEN table_name = 'label_store' THEN coalesce(sum(label), 0) END::BIGINT
FROM is_changed
LEFT JOIN cells USING (layer, table_name, snapshot_date)
WHERE changed
GROUP BY layer, table_name, snapshot_date
