SELECT DISTINCT * EXCLUDE remark, current_land_value + current_improvement_value AS price,
       pid IS NOT NULL AND report_year IS NOT NULL AND change_type IN ('upsert', 'delete')
           AS is_valid
FROM tax_updates
