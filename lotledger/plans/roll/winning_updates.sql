-- uses: priced_updates
SELECT *, count(*) OVER of_key AS n_updates
FROM priced_updates
WHERE is_valid
WINDOW of_key AS (PARTITION BY pid, report_year)
QUALIFY row_number() OVER (of_key ORDER BY issued_at DESC, update_id DESC) = 1
