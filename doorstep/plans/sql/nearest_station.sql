WITH to_measure AS (SELECT * FROM listings WHERE location IS NOT NULL), stations AS (SELECT * FROM metro_stations)
SELECT id, station_id, station_name, meters FROM to_measure LEFT JOIN {{picked_stations}} USING (id)
