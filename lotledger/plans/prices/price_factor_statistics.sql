-- uses: price_panel
WITH observed AS (
    SELECT 'year_built' AS factor, year_built::VARCHAR AS level, price_2020 AS price
    FROM price_panel WHERE fsa IS NOT NULL AND year_built < 2020
    UNION ALL
    SELECT 'fsa', fsa, price_2023
    FROM price_panel WHERE fsa IS NOT NULL QUALIFY count(*) OVER (PARTITION BY fsa) > 3
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY factor, price) AS ties,
           rank() OVER (PARTITION BY factor ORDER BY price) + (ties - 1) / 2 AS mean_rank
    FROM observed WHERE price IS NOT NULL
), grouped AS (
    SELECT *, avg(price) OVER same_level AS level_price, avg(mean_rank) OVER same_level AS level_rank
    FROM ranked WINDOW same_level AS (PARTITION BY factor, level)
)
SELECT factor, count(*) AS n_rows, count(DISTINCT level) AS n_groups,
       var_pop(level_price) / var_pop(price) AS variance_share,
       12 * var_pop(level_rank) / (count(*) + 1)
           / (1 - sum(ties * ties - 1) / (count(*) ** 3 - count(*))) AS h_statistic
FROM grouped
GROUP BY factor
