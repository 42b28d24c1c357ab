-- uses: positive_prices
WITH gains AS (
    SELECT later.fsa, pid, earlier.price AS price_2020, later.price AS price_2023,
           (later.price - earlier.price) / earlier.price * 100 AS gain_pct
    FROM positive_prices earlier JOIN positive_prices later USING (pid)
    WHERE earlier.report_year = 2020 AND later.report_year = 2023 AND later.fsa IS NOT NULL
)
SELECT fsa,
       (row_number() OVER (PARTITION BY fsa ORDER BY gain_pct DESC, pid))::INTEGER AS gain_rank,
       pid, price_2020, price_2023, gain_pct
FROM gains
QUALIFY gain_rank <= 10
