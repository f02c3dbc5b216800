-- Reads `batches`.
WITH numbered AS (
    SELECT *, row_number() OVER arrival AS arrival_number, count(*) OVER (PARTITION BY source, source_id) AS arrivals,
        last_value(address_raw IGNORE NULLS) OVER arrival AS address_so_far,
        sha256(CAST(to_json([source, source_id]) AS VARCHAR)) || '8' AS hash
    FROM batches WHERE source_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY source, source_id ORDER BY batch_id, pos)
), with_new_ads AS (
    SELECT * FROM listings
    UNION ALL BY NAME
    SELECT printf('018d61f7-1800-7%s-%s%s-%s', hash[1:3], regexp_extract(hash[19:], '[89ab]'), hash[4:6], hash[7:18]) AS id,
        source, source_id, property_type, title, currency_original, {{stored_area land_area_sotix}} AS land_area_sotix,
        {{stored_area living_area_m2}} AS living_area_m2, {{run_time}} AS created_at
    FROM numbered ANTI JOIN listings USING (source, source_id)
    WHERE arrival_number = 1
)
SELECT ad.* REPLACE (
    if(seen.source IS NULL, ad.price_original, {{stored_price seen.price_original}}) AS price_original,
    if(seen.source IS NULL, ad.price_uzs_normalized, {{stored_price seen.price_uzs_normalized}}) AS price_uzs_normalized,
    coalesce(seen.status, ad.status) AS status,
    coalesce(seen.address_so_far, ad.address_raw) AS address_raw,
    if(seen.source IS NULL, ad.updated_at, {{run_time}}) AS updated_at)
FROM with_new_ads AS ad
LEFT JOIN numbered AS seen ON seen.source = ad.source AND seen.source_id = ad.source_id AND seen.arrival_number = seen.arrivals
