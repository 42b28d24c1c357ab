-- uses: delivered_cells, accepted_files
WITH problems AS (
    SELECT file_name, line_no,
           CASE WHEN n_fields IS NULL THEN 'quotes'
                WHEN n_fields < 29 THEN 'too_few_fields'
                WHEN n_fields > 29 THEN 'too_many_fields'
                WHEN written IS NOT NULL AND value IS NULL THEN column_name END AS problem
    FROM delivered_cells
    UNION
    SELECT file_name, 1, 'header' FROM tax_export_lines ANTI JOIN accepted_files USING (file_name)
)
SELECT file_name, problem, count(*) AS n_lines, min(line_no) AS first_line_no
FROM problems
WHERE problem IS NOT NULL
GROUP BY file_name, problem
