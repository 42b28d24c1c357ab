-- uses: gazetteer_errors
SELECT tier, count(lookup_key) AS n_cases, count(km) AS n_hits,
       avg(km) AS mean_km, median(km) AS median_km, max(km) AS max_km
FROM (VALUES ('address'), ('postal'), ('fsa')) tiers(tier) LEFT JOIN gazetteer_errors USING (tier)
GROUP BY tier
