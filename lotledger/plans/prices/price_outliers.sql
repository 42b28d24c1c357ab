-- uses: priced_roll
WITH centred AS (
    SELECT pid, folio, report_year, legal_type, fsa, price,
           median(price) OVER (PARTITION BY report_year, legal_type, fsa) AS median_price
    FROM priced_roll
    WHERE report_year IS NOT NULL AND legal_type IS NOT NULL AND fsa IS NOT NULL
      AND price IS NOT NULL
)
SELECT *, median(abs(price - median_price)) OVER peers AS mad,
       (price - median_price) / nullif(mad, 0) AS score
FROM centred
WINDOW peers AS (PARTITION BY report_year, legal_type, fsa)
QUALIFY count(*) OVER peers >= 4 AND abs(score) > 5
