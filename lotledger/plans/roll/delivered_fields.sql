-- The fields of each non-empty line; null where its quoting is broken.
WITH lines AS (
    SELECT file_name, line_no,
           if(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line) || ';' AS line
    FROM tax_export_lines
    WHERE raw_line <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^";]*);)+') THEN
           [if(field LIKE '"%', replace(substr(field, 2, length(field) - 2), '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^";]*);', 1)]
       END AS fields
FROM lines
