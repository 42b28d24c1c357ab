-- uses: priced_roll
WITH yearly AS (
    SELECT pid, report_year, max(price) AS price, min(fsa) AS fsa
    FROM priced_roll
    WHERE price > 0 AND fsa IS NOT NULL
    GROUP BY pid, report_year
),
links AS (
    SELECT later.fsa, later.report_year, count(*) AS n_pairs,
           geomean(later.price / earlier.price) AS growth
    FROM yearly later
    JOIN yearly earlier ON earlier.pid = later.pid AND earlier.report_year = later.report_year - 1
    WHERE later.report_year >= 2021
    GROUP BY later.fsa, later.report_year
    HAVING count(*) > 3
)
SELECT *, if(count(*) OVER so_far = report_year - 2020, 100 * product(growth) OVER so_far, NULL)
              AS index_value
FROM links
WINDOW so_far AS (PARTITION BY fsa ORDER BY report_year)
