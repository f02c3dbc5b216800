WITH to_measure AS (SELECT * FROM listings), stations AS (SELECT * FROM metro_stations)
SELECT id, station_id, nearest_metro_meters, updated_at FROM {{measured_listings}}
