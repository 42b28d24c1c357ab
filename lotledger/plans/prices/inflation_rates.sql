-- uses: series_inflation
SELECT year, inflation_rate FROM series_inflation WHERE series = 'total_cpi'
