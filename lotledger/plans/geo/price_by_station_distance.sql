-- uses: address_prices, nearest_station_km
WITH banded AS (
    SELECT *, list_max([m FOR m IN [0, 250, 500, 1000, 2000] IF m <= distance_km * 1000])
                  AS band_from_m
    FROM address_prices JOIN nearest_station_km USING (civic_number, street_name)
    WHERE distance_km IS NOT NULL
)
SELECT band_from_m, count(*) AS n_addresses, sum(b.n_rows)::BIGINT AS n_rows,
       sum(b.total_price) / sum(b.n_rows) AS avg_price,
       median(b.avg_price) AS median_address_price
FROM banded b
GROUP BY band_from_m
