-- uses: deflated_prices
SELECT if(grouping(fsa) = 1, 'all', 'fsa') AS scope, fsa, count(*) AS n_rows,
       if(min(year) < max(year), regr_slope(real_price, year), NULL) AS slope,
       if(min(year) < max(year), regr_intercept(real_price, year), NULL) AS intercept
FROM deflated_prices
GROUP BY ROLLUP (fsa)
HAVING grouping(fsa) = 1 OR fsa IS NOT NULL
