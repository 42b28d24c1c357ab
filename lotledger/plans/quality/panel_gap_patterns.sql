-- uses: priced_roll
WITH years AS (
    SELECT pid, list(report_year) AS listed, list(report_year) FILTER (is_studied) AS kept
    FROM priced_roll
    WHERE pid IS NOT NULL AND report_year BETWEEN 2020 AND 2023
    GROUP BY pid
),
patterns AS (
    SELECT array_to_string(
               [CASE WHEN list_contains(kept, y) THEN 'K'
                     WHEN list_contains(listed, y) THEN 'X' ELSE '-' END
                FOR y IN range(2020, 2024)],
               ''
           ) AS pattern
    FROM years
)
SELECT pattern, count(*) AS n_pids, count(*) / sum(count(*)) OVER () AS share
FROM patterns
GROUP BY pattern
