-- uses: price_panel
SELECT pid, folio, price_2019, price_2020, price_2021, price_2022, price_2023, year_built, fsa
FROM price_panel
WHERE fsa IS NOT NULL AND year_built IS NOT NULL
  AND list_count([price_2019, price_2020, price_2021, price_2022, price_2023]) = 5
