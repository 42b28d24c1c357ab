-- uses: address_prices, address_station_distances
SELECT civic_number, street_name, station_id, station_name, distance_km
FROM address_prices LEFT JOIN address_station_distances USING (civic_number, street_name)
QUALIFY row_number() OVER (
    PARTITION BY civic_number, street_name ORDER BY distance_km, station_id
) = 1
