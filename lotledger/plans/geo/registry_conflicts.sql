-- uses: registry_normalised
WITH repeated AS (
    SELECT civic_number, street_name, count(*) AS n_entries,
           count(DISTINCT (lat, lon)) FILTER (lat + lon IS NOT NULL) AS n_points
    FROM registry_normalised
    WHERE civic_number IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
spreads AS (
    SELECT civic_number, street_name,
           max(sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2))) AS spread
    FROM registry_normalised a JOIN registry_normalised b USING (civic_number, street_name)
    GROUP BY ALL
)
SELECT r.*, spread,
       (SELECT count(*) FROM tax_report t
        WHERE t.to_civic_number = r.civic_number AND t.street_name = r.street_name) AS n_tax_rows
FROM repeated r JOIN spreads USING (civic_number, street_name)
