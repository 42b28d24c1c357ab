-- uses: priced_roll
SELECT report_year, legal_type, year_built // 10 * 10 AS decade, count(*) AS n_rows,
       avg(current_land_value) AS avg_land, avg(current_improvement_value) AS avg_improvement,
       sum(current_land_value) / nullif(sum(price), 0) AS land_share
FROM priced_roll
WHERE legal_type IS NOT NULL AND price IS NOT NULL AND year_built BETWEEN 1800 AND report_year
GROUP BY ALL
