-- uses: address_station_distances
SELECT s.station_id, count(d.n_rows) AS n_addresses,
       coalesce(sum(d.n_rows), 0)::BIGINT AS n_rows,
       coalesce(sum(d.total_price), 0)::BIGINT AS total_price,
       sum(d.total_price) / sum(d.n_rows) AS avg_price
FROM transit_stations s
LEFT JOIN address_station_distances d ON d.station_id = s.station_id AND d.distance_km <= 0.8
WHERE abs(s.lat) <= 90 AND abs(s.lon) <= 180
GROUP BY s.station_id
