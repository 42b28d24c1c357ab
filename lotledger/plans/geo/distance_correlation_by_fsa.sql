-- uses: panel_station_distances
SELECT fsa, count(*) AS n_pairs, avg(distance) AS mean_distance,
       if(min(distance) < max(distance), regr_slope(adjusted_2023, distance), NULL) AS slope,
       if(min(distance) < max(distance) AND min(adjusted_2023) < max(adjusted_2023),
          corr(adjusted_2023, distance), NULL) AS distance_r
FROM panel_station_distances
WHERE distance IS NOT NULL AND adjusted_2023 IS NOT NULL
GROUP BY fsa
HAVING count(*) > 3
