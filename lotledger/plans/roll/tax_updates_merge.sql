-- uses: winning_updates
SELECT pid, report_year, zoning_classification, to_civic_number, street_name, property_postal_code,
       current_land_value, current_improvement_value, year_built, update_id
FROM (
    SELECT * FROM tax_report ANTI JOIN winning_updates USING (pid, report_year)
    UNION ALL BY NAME
    SELECT * FROM winning_updates WHERE change_type = 'upsert'
)
