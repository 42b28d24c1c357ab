-- uses: tax_export_ingest, priced_roll
WITH delivery AS (
    SELECT report_year, pid, current_land_value + current_improvement_value AS price
    FROM tax_export_ingest
    WHERE NOT damaged AND report_year IS NOT NULL
),
loaded AS (
    SELECT *, true AS delivered FROM delivery
    UNION ALL
    SELECT report_year, pid, price, false FROM priced_roll ANTI JOIN delivery USING (report_year)
)
SELECT report_year, count(*) AS n_rows, count(DISTINCT pid) AS n_pids,
       sum(price)::BIGINT AS total_price, delivered
FROM loaded
GROUP BY report_year, delivered
