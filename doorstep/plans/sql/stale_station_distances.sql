WITH to_measure AS (SELECT * FROM listings), stations AS {{merged_stations}}
SELECT id, nearest_metro_meters AS stored_meters, meters AS current_meters, station_id,
    station_id NOT IN (SELECT id FROM metro_stations) AS new_station
FROM listings JOIN {{picked_stations}} USING (id)
WHERE abs(meters - CAST(nearest_metro_meters AS BIGINT)) > 100
