-- Each non-empty line's fields, null if it is badly quoted, beside the fields of its file's header.
WITH split AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*')
                THEN list_transform(
                    regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1),
                    lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END)
           END AS fields
    FROM financials_csv_lines
    WHERE line_text <> ''
)
SELECT line.*, first.fields AS header, list_transform(first.fields, lambda name: lower(name)) AS names,
       coalesce(len(line.fields) <> len(first.fields), true) AS malformed
FROM split AS line
LEFT JOIN split AS first ON first.file_name = line.file_name AND first.line_no = 1
