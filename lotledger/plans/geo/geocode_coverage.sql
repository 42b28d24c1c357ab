-- uses: located_panel
SELECT fsa, tier, count(*) AS n_rows, count(DISTINCT pid) AS n_pids, count(lat + lon) AS n_located,
       count(*) / sum(count(*)) OVER (PARTITION BY fsa) AS share
FROM located_panel
GROUP BY fsa, tier
