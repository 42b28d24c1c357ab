-- uses: winning_updates
SELECT pid, report_year, n_updates, update_id, change_type = 'delete' AS deleted,
       if(change_type = 'delete', NULL, price) AS price
FROM winning_updates
