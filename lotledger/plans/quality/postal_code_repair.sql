WITH coded AS (
    SELECT *, replace(property_postal_code, ' ', '') AS compact,
           if(regexp_full_match(compact, '([A-Za-z][0-9]){3}'),
              upper(compact[1:3] || ' ' || compact[4:6]), NULL) AS own_code
    FROM tax_report
),
commonest AS (
    SELECT to_civic_number, street_name, own_code AS address_code
    FROM coded
    WHERE own_code IS NOT NULL
    GROUP BY to_civic_number, street_name, own_code
    QUALIFY row_number() OVER (
        PARTITION BY to_civic_number, street_name ORDER BY count(*) DESC, own_code
    ) = 1
)
SELECT pid, folio, report_year, coalesce(own_code, address_code) AS postal_code,
       CASE WHEN own_code = property_postal_code THEN 'kept'
            WHEN own_code IS NOT NULL THEN 'reformatted'
            WHEN address_code IS NOT NULL THEN 'address'
            ELSE 'none' END AS origin
FROM coded LEFT JOIN commonest USING (to_civic_number, street_name)
