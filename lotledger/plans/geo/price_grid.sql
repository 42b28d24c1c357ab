-- uses: address_prices
SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
       floor(lon * cells_per_degree)::INTEGER AS cell_x,
       count(*) AS n_addresses, sum(a.n_rows)::BIGINT AS n_rows,
       sum(a.total_price)::BIGINT AS total_price, sum(a.total_price) / sum(a.n_rows) AS avg_price,
       median(a.avg_price) AS median_address_price
FROM address_prices a, (VALUES (32), (128), (512)) grids(cells_per_degree)
GROUP BY cells_per_degree, cell_y, cell_x
