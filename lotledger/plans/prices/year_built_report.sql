-- uses: price_panel
SELECT year_built, avg(price_2020) AS avg_price,
       printf('%.1fM', round(avg_price / 1e5) / 10) AS label,
       (row_number() OVER (ORDER BY year_built))::INTEGER AS sort_position
FROM price_panel
WHERE fsa IS NOT NULL AND year_built < 2020
GROUP BY year_built
