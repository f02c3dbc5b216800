SELECT cells_per_degree, CAST(floor(location.lon * cells_per_degree) AS BIGINT) AS cell_x,
    CAST(floor(location.lat * cells_per_degree) AS BIGINT) AS cell_y,
    count(*) AS listings, count(unit_price) AS priced, median(unit_price) AS median_unit_price
FROM (SELECT *, {{sale_unit_price}} AS unit_price, unnest([10, 100, 500]) AS cells_per_degree FROM listings)
WHERE status = 'active' AND location IS NOT NULL
GROUP BY ALL
