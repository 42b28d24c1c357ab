-- uses: panel_years
SELECT pid, folio, year, adjusted_price FROM panel_years WHERE adjusted_price IS NOT NULL
