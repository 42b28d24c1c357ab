-- uses: price_panel
SELECT pid, folio, fsa, price_2019,
       unnest([2019, 2020, 2021, 2022, 2023]) AS year,
       unnest([price_2019, price_2020, price_2021, price_2022, price_2023]) AS price,
       unnest([price_2019, adjusted_2020, adjusted_2021, adjusted_2022, adjusted_2023])
           AS adjusted_price
FROM price_panel
