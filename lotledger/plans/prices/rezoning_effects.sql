-- uses: priced_roll
WITH dearest AS (
    SELECT pid, report_year, price, zoning_classification AS zoning
    FROM priced_roll
    WHERE price > 0 AND zoning_classification IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pid, report_year ORDER BY price DESC, zoning) = 1
)
SELECT later.report_year, earlier.zoning AS from_zoning, later.zoning AS to_zoning,
       count(*) AS n_pids,
       median((later.price - earlier.price) / earlier.price * 100) AS median_change_pct
FROM dearest later
JOIN dearest earlier ON earlier.pid = later.pid AND earlier.report_year = later.report_year - 1
GROUP BY ALL
