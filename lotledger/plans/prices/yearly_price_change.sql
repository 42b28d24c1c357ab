-- uses: positive_prices
SELECT later.pid, later.report_year, later.price,
       earlier.report_year AS prior_year, earlier.price AS prior_price,
       (later.price - earlier.price) / earlier.price * 100 AS change_pct,
       (pow(later.price / earlier.price, 1 / (later.report_year - earlier.report_year)) - 1) * 100
           AS annual_pct
FROM positive_prices later
ASOF JOIN positive_prices earlier
    ON earlier.pid = later.pid AND earlier.report_year < later.report_year
