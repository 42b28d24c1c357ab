-- uses: inflation_rates, adjusted_prices_long, price_panel, complete_histories, located_panel
SELECT 'inflation_rate' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_pids FROM inflation_rates
UNION ALL SELECT 'adjusted_prices', count(*), count(DISTINCT pid) FROM adjusted_prices_long
UNION ALL SELECT 'adjusted_prices_2023', count(*), count(DISTINCT pid) FROM price_panel
UNION ALL SELECT 'all_years', count(*), count(DISTINCT pid) FROM price_panel WHERE fsa IS NOT NULL
UNION ALL SELECT 'addresses', count(*), count(DISTINCT pid) FROM price_panel WHERE fsa IS NOT NULL
UNION ALL SELECT 'predictions_2023', count(*), count(DISTINCT pid) FROM complete_histories
UNION ALL SELECT 'forecast_2024', count(*), count(DISTINCT pid) FROM complete_histories
UNION ALL SELECT 'coordinates', count(*), count(DISTINCT pid) FROM located_panel
