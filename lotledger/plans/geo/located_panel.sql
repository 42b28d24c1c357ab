-- uses: price_panel, registry_normalised, home_gazetteer
SELECT p.pid, p.folio, p.fsa, coalesce(p.to_civic_number, 0) AS civic_number, p.street_name,
       if(r.street_name IS NULL, coalesce(house.lat, code.lat, area.lat), r.lat) AS lat,
       if(r.street_name IS NULL, coalesce(house.lon, code.lon, area.lon), r.lon) AS lon,
       if(r.street_name IS NULL, coalesce(house.tier, code.tier, area.tier, 'unresolved'),
          'registry') AS tier,
       p.adjusted_2023
FROM price_panel p
LEFT JOIN registry_normalised r
    ON r.civic_number = coalesce(p.to_civic_number, 0) AND r.street_name = p.street_name
LEFT JOIN home_gazetteer house
    ON house.tier = 'address'
   AND house.lookup_key = coalesce(p.to_civic_number, 0) || ' ' || p.street_name || ', Port Averly'
LEFT JOIN home_gazetteer code
    ON code.tier = 'postal' AND code.lookup_key = nullif(p.property_postal_code, '')
LEFT JOIN home_gazetteer area ON area.tier = 'fsa' AND area.lookup_key = nullif(p.fsa, '')
WHERE p.fsa IS NOT NULL
