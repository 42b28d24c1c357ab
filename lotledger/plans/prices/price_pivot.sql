-- uses: priced_roll
SELECT pid,
       max(previous_price) FILTER (report_year = 2020) AS price_2019,
       max(price) FILTER (report_year = 2020) AS price_2020,
       max(price) FILTER (report_year = 2021) AS price_2021,
       max(price) FILTER (report_year = 2022) AS price_2022,
       max(price) FILTER (report_year = 2023) AS price_2023,
       max(price) FILTER (report_year = 2024) AS price_2024,
       list_count([price_2019, price_2020, price_2021, price_2022, price_2023, price_2024])::INTEGER
           AS n_prices
FROM priced_roll
WHERE pid IS NOT NULL AND report_year BETWEEN 2020 AND 2024
GROUP BY pid
