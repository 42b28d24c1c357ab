SELECT *,
       current_land_value + current_improvement_value AS price,
       previous_land_value + previous_improvement_value AS previous_price,
       left(property_postal_code, 3) AS fsa,
       coalesce(
           zoning_classification
               NOT IN ('Industrial', 'Historial Area', 'Other', 'Limited Agriculture'),
           false
       ) AS is_studied
FROM tax_report
