SELECT source, source_id, batch_id, pos, seen_at, title, {{finite price_uzs_normalized}} AS price_uzs_normalized
FROM {{distinct_sightings}} ANTI JOIN listings USING (source, source_id)
QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY batch_id, pos) = 1
