-- uses: priced_roll
WITH yearly AS (
    SELECT pid, report_year, max(price) AS price,
           max(year_built) FILTER (year_built BETWEEN 1800 AND report_year) AS built,
           max(big_improvement_year) FILTER (big_improvement_year BETWEEN 1800 AND report_year)
               AS improved
    FROM priced_roll
    WHERE price > 0
    GROUP BY pid, report_year
)
SELECT later.report_year,
       CASE WHEN later.built > greatest(earlier.built, later.report_year - 3) THEN 'rebuilt'
            WHEN later.improved > greatest(earlier.improved, later.report_year - 3) THEN 'renovated'
            WHEN later.built IS DISTINCT FROM earlier.built
              OR later.improved IS DISTINCT FROM earlier.improved THEN 'corrected'
            ELSE 'none' END AS work,
       count(*) AS n_pids,
       median((later.price - earlier.price) / earlier.price * 100) AS median_change_pct
FROM yearly later
JOIN yearly earlier ON earlier.pid = later.pid AND earlier.report_year = later.report_year - 1
GROUP BY ALL
