-- uses: price_panel
SELECT fsa, count(*) AS n_rows, avg(price_2023) AS avg_price,
       printf('%.1fM', round(avg_price / 1e5) / 10) AS label,
       (row_number() OVER (ORDER BY avg_price NULLS FIRST, fsa))::INTEGER AS sort_position
FROM price_panel
WHERE fsa IS NOT NULL
GROUP BY fsa
HAVING count(*) > 3
