-- The well-formed lines of the files whose header has each financials column exactly once.
WITH declared AS (
    SELECT column_name FROM (DESCRIBE customer_financials)
), matches AS (
    SELECT file_name, column_name
    FROM (SELECT file_name, unnest(names) AS column_name FROM split_branch_lines WHERE line_no = 1)
    JOIN declared USING (column_name)
), accepted AS (
    SELECT file_name FROM matches GROUP BY file_name HAVING count(*) = 22 AND count(DISTINCT column_name) = 22
)
SELECT * EXCLUDE (malformed) FROM csv_scan SEMI JOIN accepted USING (file_name) WHERE NOT malformed
