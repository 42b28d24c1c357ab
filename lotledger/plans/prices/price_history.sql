-- uses: priced_roll
WITH offers AS (
    SELECT pid, report_year AS year, price, 'current' AS origin FROM priced_roll
    UNION ALL SELECT pid, report_year - 1, previous_price, 'previous' FROM priced_roll
)
SELECT * FROM offers
WHERE pid IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid, year ORDER BY origin, price DESC) = 1
