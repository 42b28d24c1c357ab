-- uses: priced_roll
SELECT pid, report_year, max(price) AS price, min(fsa) AS fsa
FROM priced_roll
WHERE pid IS NOT NULL AND report_year IS NOT NULL AND price > 0
GROUP BY pid, report_year
