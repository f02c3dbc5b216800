-- Reads `to_measure` and `stations`.
SELECT a.id, b.id AS station_id, b.name AS station_name, CAST(round_even({{meters_from_a_to_b}}, 0) AS INTEGER) AS meters
FROM to_measure AS a, stations AS b
WHERE a.location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.id ORDER BY pow(a.location.lon - b.location.lon, 2) + pow(a.location.lat - b.location.lat, 2), b.id) = 1
