-- uses: price_panel, registry_normalised
WITH addresses AS (
    SELECT pid, folio, fsa, coalesce(to_civic_number, 0) AS civic_number, street_name,
           property_postal_code
    FROM price_panel
    WHERE fsa IS NOT NULL
)
SELECT * FROM addresses ANTI JOIN registry_normalised USING (civic_number, street_name)
