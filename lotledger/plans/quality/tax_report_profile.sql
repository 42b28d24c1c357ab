WITH cells AS (
    SELECT *
    FROM (SELECT report_year, COLUMNS(* EXCLUDE report_year)::VARCHAR FROM tax_report)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE report_year)))
)
SELECT report_year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM cells JOIN (SELECT column_name, column_type FROM (DESCRIBE tax_report)) USING (column_name)
GROUP BY report_year, column_name
