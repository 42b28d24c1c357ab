SELECT pid, report_year, count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions,
       count(DISTINCT folio) AS n_folios,
       min(current_land_value + current_improvement_value) AS min_price,
       max(current_land_value + current_improvement_value) AS max_price
FROM tax_report whole_row
WHERE pid IS NOT NULL AND report_year IS NOT NULL
GROUP BY pid, report_year
HAVING count(*) > 1
