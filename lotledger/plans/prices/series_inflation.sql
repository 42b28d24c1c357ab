WITH readings AS (
    SELECT 'total_cpi' AS series, trim(obs_date) AS month, trim(total_cpi) AS value FROM cpi_monthly
    UNION ALL SELECT 'core_cpi', trim(obs_date), trim(core_cpi) FROM cpi_monthly
    UNION ALL SELECT 'shelter_cpi', trim(obs_date), trim(shelter_cpi) FROM cpi_monthly
),
levels AS (
    SELECT series, year(try_cast(month AS DATE))::INTEGER AS year,
           avg(try_cast(value AS DOUBLE)) AS level
    FROM readings
    WHERE regexp_full_match(month, '\d{4}-\d\d-\d\d')
      AND regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)')
    GROUP BY ALL
)
SELECT series, later.year, (later.level - base.level) / base.level * 100 AS inflation_rate
FROM levels later JOIN levels base USING (series)
WHERE base.year = 2019 AND base.level <> 0 AND later.year BETWEEN 2020 AND 2023
