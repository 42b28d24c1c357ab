-- uses: located_panel
SELECT p.*,
       (SELECT min(sqrt(pow(p.lat - s.lat, 2) + pow(p.lon - s.lon, 2)))
        FROM transit_stations s
        WHERE isfinite(s.lat) AND isfinite(s.lon) AND isfinite(p.lat) AND isfinite(p.lon)
       ) AS distance
FROM located_panel p
