WITH to_geocode AS (SELECT * FROM listings), to_measure AS {{geocoded_listings}}, stations AS (SELECT * FROM metro_stations)
SELECT id, outcome, location.lon AS lon, location.lat AS lat, district,
    if(outcome = 'geocoded', meters, nearest_metro_meters) AS nearest_metro_meters, geocode_status, updated_at
FROM to_measure LEFT JOIN {{picked_stations}} USING (id)
