-- uses: address_prices, nearby_stops
SELECT civic_number, street_name,
       first(s.stop_id ORDER BY s.distance_km, s.stop_id) AS stop_id,
       min(s.distance_km) AS distance_km,
       count(*) FILTER (s.distance_km <= 0.4) AS stops_nearby
FROM address_prices
LEFT JOIN (SELECT * FROM nearby_stops WHERE distance_km <= 2) s USING (civic_number, street_name)
GROUP BY civic_number, street_name
