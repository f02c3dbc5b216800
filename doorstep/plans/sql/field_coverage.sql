WITH texts AS (
    SELECT source, {{utc_month created_at}} AS month, CAST(COLUMNS([
        'property_type', 'deal_type', 'title', 'price_original', 'price_uzs_normalized', 'land_area_sotix', 'living_area_m2',
        'room_count', 'address_raw', 'district', 'location', 'nearest_metro_meters']) AS VARCHAR)
    FROM listings
)
SELECT source, month, field, count(*) AS listings, count(*) FILTER ({{trimmed text}} <> '') AS filled, filled / count(*) AS share
FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (source, month))))
GROUP BY source, month, field
