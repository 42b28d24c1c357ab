-- uses: priced_roll
WITH yearly AS (
    SELECT pid, report_year, max(price) AS price,
           list_sort(list(DISTINCT COLUMNS(['folio', 'legal_type', 'zoning_classification',
               'to_civic_number', 'street_name', 'property_postal_code', 'year_built']))),
           min(report_year) OVER (PARTITION BY pid) AS first_year
    FROM priced_roll
    WHERE pid IS NOT NULL AND report_year IS NOT NULL
    GROUP BY pid, report_year
), compared AS (
    SELECT coalesce(b.pid, a.pid) AS pid, coalesce(b.report_year, a.report_year + 1) AS report_year,
           CASE WHEN b.pid IS NULL THEN 'dropped' WHEN a.pid IS NOT NULL THEN 'changed'
                WHEN b.first_year = b.report_year THEN 'added' ELSE 'returned' END AS change_kind,
           nullif(concat_ws(',',
               if(a.folio <> b.folio, 'folio', NULL),
               if(a.legal_type <> b.legal_type, 'legal_type', NULL),
               if(a.zoning_classification <> b.zoning_classification, 'zoning_classification', NULL),
               if(a.to_civic_number <> b.to_civic_number, 'to_civic_number', NULL),
               if(a.street_name <> b.street_name, 'street_name', NULL),
               if(a.property_postal_code <> b.property_postal_code, 'property_postal_code', NULL),
               if(a.year_built <> b.year_built, 'year_built', NULL)), '') AS changed_columns,
           a.price AS price_before, b.price AS price_after
    FROM yearly a FULL JOIN yearly b ON a.pid = b.pid AND a.report_year + 1 = b.report_year
)
SELECT * FROM compared
WHERE report_year >= 2021 AND report_year IN (SELECT report_year FROM yearly)
  AND (change_kind <> 'changed' OR changed_columns IS NOT NULL)
