-- uses: complete_histories, inflation_rates
WITH scored AS (
    SELECT fsa, price_2023,
           price_2022 * (SELECT 100 + inflation_rate FROM inflation_rates WHERE year = 2023)
               / (SELECT 100 + inflation_rate FROM inflation_rates WHERE year = 2022)
               - price_2023 AS miss
    FROM complete_histories
)
SELECT fsa, count(*) AS n_rows, avg(miss) AS mean_error, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       if(min(price_2023) < max(price_2023), 1 - avg(miss * miss) / var_pop(price_2023), NULL) AS r2
FROM scored
GROUP BY fsa
