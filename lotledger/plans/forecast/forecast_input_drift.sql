-- uses: complete_histories
WITH moves AS (
    SELECT fsa, unnest([2019, 2020, 2021, 2022]) AS feature_year,
           unnest([price_2019, price_2020, price_2021, price_2022]) AS old_price,
           unnest([price_2020, price_2021, price_2022, price_2023]) AS new_price
    FROM complete_histories
), samples AS (
    SELECT feature_year, if(grouping(fsa) = 1, 'all', 'fsa') AS scope, fsa,
           list(old_price) AS olds, list(new_price) AS news
    FROM moves
    GROUP BY GROUPING SETS ((feature_year), (feature_year, fsa))
), gaps AS (
    SELECT feature_year, fsa, sum(step) OVER (PARTITION BY feature_year, fsa ORDER BY price) AS gap
    FROM (SELECT feature_year, fsa, unnest(olds) AS price, 1 AS step FROM samples
          UNION ALL SELECT feature_year, fsa, unnest(news), -1 FROM samples)
), ranges AS (
    SELECT *, list_min(olds) AS lowest, list_max(olds) AS highest FROM samples
)
SELECT feature_year, scope, fsa, len(olds) AS n_rows,
       list_avg(olds) AS old_mean, list_avg(news) AS new_mean,
       (SELECT max(abs(gap)) FROM gaps
        WHERE gaps.feature_year = ranges.feature_year
          AND gaps.fsa IS NOT DISTINCT FROM ranges.fsa) / len(olds) AS drift,
       len([price FOR price IN news IF price NOT BETWEEN lowest AND highest]) AS n_outside
FROM ranges
