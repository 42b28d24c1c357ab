-- uses: priced_updates, priced_roll
SELECT update_id, pid, report_year, max(r.price) AS roll_price, u.price AS new_price,
       (new_price - roll_price) / roll_price * 100 AS change_pct
FROM priced_updates u JOIN priced_roll r USING (pid, report_year)
WHERE change_type = 'upsert'
GROUP BY update_id, pid, report_year, u.price
HAVING roll_price > 0 AND 4 * abs(new_price - roll_price) > roll_price
