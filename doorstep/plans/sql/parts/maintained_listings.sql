-- Reads `district_names`, the result of unify_district_names.
WITH judged AS (
    SELECT *, location.lon BETWEEN 55.9 AND 73.2 AND location.lat BETWEEN 37.1 AND 45.6 AS inside,
        location.lat BETWEEN 55.9 AND 73.2 AND location.lon BETWEEN 37.1 AND 45.6 AS swapped
    FROM listings
), placed AS MATERIALIZED (
    SELECT judged.* EXCLUDE (inside, swapped) REPLACE (
        CASE WHEN inside THEN location WHEN swapped THEN struct_pack(lon := location.lat, lat := location.lon) END AS location,
        if(NOT inside, NULL, nearest_metro_meters) AS nearest_metro_meters,
        if(NOT (inside OR swapped), NULL, geocode_status) AS geocode_status,
        coalesce(district_names.district, judged.district) AS district)
    FROM judged LEFT JOIN district_names ON spelling = judged.district
), filled AS (
    WITH listings AS (SELECT * FROM placed)
    SELECT ad.* REPLACE (
        voted.district AS district,
        coalesce(remeasured.nearest_metro_meters, measured.nearest_metro_meters) AS nearest_metro_meters,
        rooms.room_count AS room_count)
    FROM listings AS ad JOIN {{fill_districts}} AS voted USING (id)
    JOIN {{remeasure_station_distances}} AS remeasured USING (id) JOIN {{refresh_station_distances}} AS measured USING (id)
    JOIN {{fill_room_counts}} AS rooms USING (id)
), mended AS MATERIALIZED (
    SELECT filled.* REPLACE (
        coalesce(price_uzs_normalized, price_uzs) AS price_uzs_normalized,
        coalesce(price_usd_normalized, price_usd) AS price_usd_normalized)
    FROM filled JOIN {{convert_prices_by_date}} USING (id)
)
SELECT id, source, source_id, property_type, deal_type, title, description, price_original, currency_original,
    price_uzs_normalized, price_usd_normalized, land_area_sotix, living_area_m2, room_count, address_raw, district,
    location.lon AS lon, location.lat AS lat, nearest_metro_meters, geocode_status, status, created_at,
    if(id IN (SELECT id FROM (FROM mended EXCEPT FROM listings)), {{run_time}}, updated_at) AS updated_at
FROM mended
