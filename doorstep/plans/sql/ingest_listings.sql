WITH batches AS {{crawled_batches}}
SELECT source, source_id, id, property_type, title, price_original, currency_original, price_uzs_normalized,
    land_area_sotix, living_area_m2, address_raw, status, created_at, updated_at
FROM {{merged_listings}}
