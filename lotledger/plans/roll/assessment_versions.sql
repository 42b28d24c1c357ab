-- uses: priced_updates
SELECT update_id, pid, report_year,
       (count(*) FILTER (change_type = 'upsert') OVER in_order)::INTEGER AS version_no,
       issued_at AS valid_from, lead(issued_at) OVER in_order AS valid_to, price
FROM priced_updates
WHERE is_valid
WINDOW in_order AS (PARTITION BY pid, report_year ORDER BY issued_at, update_id)
QUALIFY change_type = 'upsert'
