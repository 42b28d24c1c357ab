-- uses: panel_years, inflation_rates
SELECT pid, folio, fsa, year, price,
       price / (1 + coalesce(inflation_rate, 0) / 100) AS real_price,
       (real_price - price_2019) / nullif(price_2019, 0) * 100 AS real_gain_pct
FROM panel_years LEFT JOIN inflation_rates USING (year)
WHERE price IS NOT NULL
