-- uses: priced_roll, inflation_rates
WITH kept AS (
    SELECT priced_roll.*, 1 + inflation_rate / 100 AS factor
    FROM priced_roll JOIN inflation_rates ON report_year = year
    WHERE is_studied
)
SELECT y23.pid, y23.folio, y23.to_civic_number, y23.street_name, y23.property_postal_code,
       y23.fsa, y23.year_built,
       y20.previous_price AS price_2019, y20.price AS price_2020, y21.price AS price_2021,
       y22.price AS price_2022, y23.price AS price_2023,
       y20.previous_price * y20.factor AS adjusted_2020,
       y20.previous_price * y21.factor AS adjusted_2021,
       y20.previous_price * y22.factor AS adjusted_2022,
       y20.previous_price * y23.factor AS adjusted_2023
FROM kept y23
LEFT JOIN kept y22 ON y22.pid = y23.pid AND y22.report_year = 2022
LEFT JOIN kept y21 ON y21.pid = y23.pid AND y21.report_year = 2021
LEFT JOIN kept y20 ON y20.pid = y23.pid AND y20.report_year = 2020
WHERE y23.report_year = 2023
