-- uses: priced_roll
SELECT later.pid, later.report_year, max(later.previous_price) AS stated_price,
       max(earlier.price) AS recorded_price, stated_price - recorded_price AS difference
FROM priced_roll later
JOIN priced_roll earlier ON earlier.pid = later.pid AND earlier.report_year = later.report_year - 1
GROUP BY later.pid, later.report_year
HAVING stated_price <> recorded_price
