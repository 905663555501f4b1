-- What a run would store per table and month from 2023-01 to 2025-01, from the feed or from late rows.
WITH tables(layer, table_name) AS (
    VALUES ('bronze', 'clickstream'), ('bronze', 'attributes'), ('bronze', 'financials'), ('bronze', 'loan_daily'),
           ('silver', 'clickstream'), ('silver', 'attributes'), ('silver', 'financials'), ('silver', 'loan_daily'),
           ('gold', 'feature_store'), ('gold', 'label_store')
), slots AS (
    SELECT *, unnest([false, true]) AS late
    FROM (SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
                        AS snapshot_date
          FROM tables)
)
SELECT layer, table_name, snapshot_date, late, count(null_cells) AS row_count,
       coalesce(sum(null_cells), 0)::BIGINT AS null_cells,
       CASE WHEN table_name = 'label_store' THEN coalesce(sum(label), 0) END::BIGINT AS defaults
FROM slots
LEFT JOIN stored_row_tallies USING (layer, table_name, snapshot_date, late)
GROUP BY layer, table_name, snapshot_date, late
