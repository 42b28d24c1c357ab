-- uses: priced_roll
SELECT report_year, count(*) AS n_rows,
       count(*) FILTER (is_studied) AS n_zoned,
       count(fsa) FILTER (is_studied) AS n_with_fsa,
       count(price) FILTER (is_studied AND fsa IS NOT NULL) AS n_priced,
       count(price) FILTER (
           is_studied AND fsa IS NOT NULL AND pid IS NOT NULL AND year_built IS NOT NULL
       ) AS n_complete
FROM priced_roll
GROUP BY report_year
