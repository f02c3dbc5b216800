WITH to_geocode AS (SELECT * FROM listings)
SELECT id, outcome, location.lon AS lon, location.lat AS lat, district, nearest_metro_meters, geocode_status, updated_at
FROM {{geocoded_listings}}
