-- uses: delivered_cells
WITH records AS (
    SELECT file_name, line_no, map_from_entries(list((column_name, value))) AS cells,
           any_value(n_fields) IS DISTINCT FROM 29 OR count(value) < count(written) AS damaged
    FROM delivered_cells
    GROUP BY file_name, line_no
)
SELECT file_name, line_no,
       cells['pid'] AS pid,
       cells['legal_type'] AS legal_type,
       cells['folio'] AS folio,
       cells['land_coordinate']::BIGINT AS land_coordinate,
       cells['zoning_district'] AS zoning_district,
       cells['zoning_classification'] AS zoning_classification,
       cells['lot'] AS lot,
       cells['plan'] AS plan,
       cells['block'] AS block,
       cells['district_lot'] AS district_lot,
       cells['from_civic_number']::INTEGER AS from_civic_number,
       cells['to_civic_number']::INTEGER AS to_civic_number,
       cells['street_name'] AS street_name,
       cells['property_postal_code'] AS property_postal_code,
       cells['narrative_legal_line1'] AS narrative_legal_line1,
       cells['narrative_legal_line2'] AS narrative_legal_line2,
       cells['narrative_legal_line3'] AS narrative_legal_line3,
       cells['narrative_legal_line4'] AS narrative_legal_line4,
       cells['narrative_legal_line5'] AS narrative_legal_line5,
       cells['current_land_value']::BIGINT AS current_land_value,
       cells['current_improvement_value']::BIGINT AS current_improvement_value,
       cells['tax_assessment_year']::INTEGER AS tax_assessment_year,
       cells['previous_land_value']::BIGINT AS previous_land_value,
       cells['previous_improvement_value']::BIGINT AS previous_improvement_value,
       cells['year_built']::INTEGER AS year_built,
       cells['big_improvement_year']::INTEGER AS big_improvement_year,
       cells['tax_levy']::DECIMAL(12, 2) AS tax_levy,
       cells['neighbourhood_code'] AS neighbourhood_code,
       cells['report_year']::INTEGER AS report_year,
       damaged
FROM records
