-- The first type that fits all values of each column of each file.
WITH headed AS (
    SELECT file_name, generate_subscripts(header, 1) AS column_position, unnest(header) AS column_name
    FROM split_branch_lines
    WHERE line_no = 1
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS cell
    FROM split_branch_lines
    WHERE line_no <> 1 AND NOT malformed
)
SELECT file_name, column_position::INTEGER AS column_position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL)
                 AND count(cell) > 0 THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                 AND count(cell) > 0 THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'))
                 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL)
                 AND count(cell) > 0 THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM headed
LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (file_name, column_position)
GROUP BY file_name, column_position, column_name
