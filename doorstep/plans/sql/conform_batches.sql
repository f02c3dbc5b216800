WITH typed AS (
    SELECT *, {{stored_price price_original}} AS price, {{stored_price price_uzs_normalized}} AS uzs,
        {{stored_area land_area_sotix}} AS land, {{stored_area living_area_m2}} AS living,
        [price_original, price_uzs_normalized, land_area_sotix, living_area_m2] AS numbers
    FROM (SELECT DISTINCT * FROM load_batches)
)
SELECT batch_id, pos, source, source_id, price AS price_original, uzs AS price_uzs_normalized,
    land AS land_area_sotix, living AS living_area_m2,
    len(list_filter(numbers, lambda number: NOT isnan(number))) > list_count([price, uzs, land, living]) AS overflow,
    (length(source) > 50 OR length(source_id) > 100 OR length(property_type) > 20 OR length(currency_original) > 10
        OR length(status) > 20) IS TRUE AS too_long,
    source_id IS NULL AS missing_key
FROM typed
