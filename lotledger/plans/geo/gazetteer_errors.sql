-- uses: address_prices, home_gazetteer
WITH cases AS (
    SELECT DISTINCT p.civic_number, p.street_name, property_postal_code AS code, lat, lon
    FROM tax_report r
    JOIN address_prices p ON p.civic_number = r.to_civic_number AND p.street_name = r.street_name
    WHERE report_year = 2023 AND property_postal_code IS NOT NULL
),
lookups AS (
    SELECT lat, lon, unnest(['address', 'postal', 'fsa']) AS tier,
           unnest([civic_number || ' ' || street_name || ', Port Averly', code, left(code, 3)])
               AS lookup_key
    FROM cases
)
SELECT tier, lookup_key,
       12742 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       )) AS km
FROM lookups a
LEFT JOIN (SELECT * FROM home_gazetteer WHERE isfinite(lat + lon)) b USING (tier, lookup_key)
