-- uses: panel_station_distances
SELECT pid, folio, lat, lon, adjusted_2023, distance FROM panel_station_distances
