-- Pairs of an address and a bus stop, among them all those at most 2 km apart.
-- uses: address_prices
SELECT civic_number, street_name, stop_id,
       12742 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       )) AS distance_km
FROM address_prices a
JOIN (SELECT * FROM bus_stops WHERE abs(lat) <= 90 AND abs(lon) <= 180) b
    ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
