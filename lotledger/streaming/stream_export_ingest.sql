-- uses: tax_export_ingest, accepted_files
SELECT file_name, file_name IN (SELECT file_name FROM accepted_files) AS accepted,
       count(line_no) AS n_rows, count(*) FILTER (damaged) AS n_damaged,
       (sum(current_land_value + current_improvement_value) FILTER (NOT damaged))::BIGINT
           AS total_price
FROM (SELECT DISTINCT file_name FROM tax_export_lines) LEFT JOIN tax_export_ingest USING (file_name)
GROUP BY file_name
