-- uses: priced_updates, registry_normalised, home_gazetteer
WITH upserts AS (
    SELECT update_id, pid, coalesce(to_civic_number, 0) AS civic_number, street_name,
           nullif(property_postal_code, '') AS code
    FROM priced_updates
    WHERE change_type = 'upsert'
),
lookups AS (
    SELECT update_id, unnest(['address', 'postal', 'fsa']) AS tier,
           unnest([civic_number || ' ' || street_name || ', Port Averly', code, left(code, 3)])
               AS lookup_key
    FROM upserts
),
hits AS (
    SELECT update_id, 'registry' AS tier, lat, lon
    FROM upserts JOIN registry_normalised USING (civic_number, street_name)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT update_id, tier, lat, lon FROM lookups JOIN home_gazetteer USING (tier, lookup_key)
)
SELECT update_id, pid, coalesce(hits.tier, 'unresolved') AS tier, lat, lon
FROM upserts LEFT JOIN hits USING (update_id)
QUALIFY row_number() OVER (
    PARTITION BY update_id
    ORDER BY list_position(['registry', 'address', 'postal', 'fsa'], hits.tier), lat, lon
) = 1
