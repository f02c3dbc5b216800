SELECT id, source, source_id, property_type, deal_type, title, description, price_original, currency_original,
    price_uzs_normalized, price_usd_normalized, land_area_sotix, living_area_m2, room_count, address_raw, district,
    location.lon AS lon, location.lat AS lat, nearest_metro_meters, geocode_status, status, created_at, updated_at
FROM listings
