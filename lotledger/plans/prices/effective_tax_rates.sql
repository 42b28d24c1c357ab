-- uses: priced_roll
SELECT report_year, zoning_classification, count(*) AS n_rows,
       sum(tax_levy)::DECIMAL(22, 2) AS total_levy,
       1000 * sum(tax_levy)::DOUBLE / sum(price) AS overall_rate,
       median(1000 * tax_levy::DOUBLE / price) AS median_rate
FROM priced_roll
WHERE report_year IS NOT NULL AND tax_levy IS NOT NULL AND price > 0
GROUP BY report_year, zoning_classification
