-- uses: series_inflation, panel_years
SELECT series, year, inflation_rate, count(price) AS n_rows,
       count(*) FILTER (price > price_2019 * (1 + inflation_rate / 100)) AS n_above,
       n_above / nullif(n_rows, 0) AS share_above
FROM series_inflation LEFT JOIN (SELECT * FROM panel_years WHERE price_2019 > 0) USING (year)
GROUP BY series, year, inflation_rate
