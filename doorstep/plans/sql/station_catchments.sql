SELECT id AS station_id, name, count(*) FILTER (meters <= 500) AS within_500m, count(*) FILTER (meters <= 1000) AS within_1000m,
    median(unit_price) FILTER (meters <= 1000) AS median_unit_price
FROM metro_stations LEFT JOIN (
    SELECT b.id, {{meters_from_a_to_b}} AS meters, {{sale_unit_price}} AS unit_price
    FROM listings AS a, metro_stations AS b WHERE a.status = 'active' AND a.location IS NOT NULL
) USING (id)
GROUP BY ALL
