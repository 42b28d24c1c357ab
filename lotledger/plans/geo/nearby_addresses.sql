-- Pairs of different addresses, among them all those at most 0.2 km apart.
-- uses: address_prices
SELECT a.civic_number, a.street_name, a.avg_price,
       b.civic_number AS other_number, b.street_name AS other_street, b.avg_price AS other_price,
       12742 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       )) AS distance_km
FROM address_prices a JOIN address_prices b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
WHERE (a.civic_number, a.street_name) <> (b.civic_number, b.street_name)
