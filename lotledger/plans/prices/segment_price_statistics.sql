-- uses: priced_roll
SELECT (3 - grouping(zoning_classification) - grouping(legal_type))::INTEGER AS depth,
       report_year, zoning_classification, legal_type,
       count(*) AS n_rows, avg(price) AS mean_price, median(price) AS median_price,
       stddev_pop(price) AS stddev_price, min(price) AS min_price, max(price) AS max_price
FROM priced_roll
WHERE report_year IS NOT NULL AND price IS NOT NULL
GROUP BY report_year, ROLLUP (zoning_classification, legal_type)
