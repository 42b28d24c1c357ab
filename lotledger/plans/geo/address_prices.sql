-- uses: priced_roll, registry_normalised
WITH points AS (
    SELECT * FROM registry_normalised
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY civic_number, street_name ORDER BY lat, lon) = 1
)
SELECT p.civic_number, p.street_name, lat, lon, count(*) AS n_rows,
       sum(price)::BIGINT AS total_price, avg(price) AS avg_price
FROM priced_roll r
JOIN points p ON p.civic_number = r.to_civic_number AND p.street_name = r.street_name
WHERE report_year = 2023 AND price > 0
GROUP BY ALL
