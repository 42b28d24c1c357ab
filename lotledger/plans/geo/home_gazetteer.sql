SELECT DISTINCT tier, lookup_key, lat, lon FROM gazetteer WHERE country_code = 'ca'
