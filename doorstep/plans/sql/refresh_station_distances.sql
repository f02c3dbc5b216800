WITH to_measure AS (SELECT * FROM listings), stations AS {{merged_stations}}
SELECT id, station_id, station_name, nearest_metro_meters, updated_at FROM {{measured_listings}}
