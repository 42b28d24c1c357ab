-- uses: address_prices, nearby_addresses
WITH neighbours AS (
    SELECT civic_number, street_name, other_price
    FROM nearby_addresses
    WHERE distance_km <= 0.2
    QUALIFY row_number() OVER (
        PARTITION BY civic_number, street_name ORDER BY distance_km, other_street, other_number
    ) <= 5
)
SELECT civic_number, street_name, avg_price, count(other_price)::INTEGER AS n_neighbours,
       avg(other_price) AS neighbour_price, avg_price / neighbour_price AS price_ratio
FROM address_prices LEFT JOIN neighbours USING (civic_number, street_name)
GROUP BY civic_number, street_name, avg_price
