-- uses: address_prices
SELECT a.*, station_id, station_name,
       12742 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       )) AS distance_km
FROM address_prices a,
     (SELECT * FROM transit_stations WHERE abs(lat) <= 90 AND abs(lon) <= 180) b
