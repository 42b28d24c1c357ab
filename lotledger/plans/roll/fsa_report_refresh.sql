-- uses: tax_updates_merge
SELECT report_year, left(property_postal_code, 3) AS fsa, count(*) AS n_rows,
       count(current_land_value + current_improvement_value) AS n_priced,
       avg(current_land_value + current_improvement_value) AS avg_price
FROM tax_updates_merge
WHERE report_year IS NOT NULL AND property_postal_code IS NOT NULL
GROUP BY ALL
