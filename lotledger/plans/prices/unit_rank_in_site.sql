-- uses: priced_roll
SELECT pid, folio, land_coordinate, report_year, price,
       count(*) OVER site AS site_rows,
       rank() OVER (site ORDER BY price DESC) AS price_rank,
       price / nullif(sum(price) OVER site, 0) AS value_share
FROM priced_roll
WHERE legal_type = 'STRATA' AND land_coordinate IS NOT NULL AND report_year IS NOT NULL
  AND price IS NOT NULL
WINDOW site AS (PARTITION BY land_coordinate, report_year)
