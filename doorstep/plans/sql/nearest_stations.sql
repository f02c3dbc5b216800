SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY meters, station_id) AS INTEGER) AS rank, station_id, station_name, meters
FROM (
    SELECT a.id, b.id AS station_id, b.name AS station_name, CAST(round_even({{meters_from_a_to_b}}, 0) AS INTEGER) AS meters
    FROM listings AS a, metro_stations AS b WHERE a.location IS NOT NULL
)
QUALIFY rank <= 3
