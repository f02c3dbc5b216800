SELECT source, source_id, CASE WHEN old.id IS NULL THEN 'insert' WHEN differing = '' THEN 'touch' ELSE 'update' END AS change,
    if(old.id IS NULL, NULL, differing) AS changed_columns, old.price_original AS old_price, new.price_original AS new_price,
    old.status AS old_status, new.status AS new_status
FROM {{load_listings}} AS new SEMI JOIN load_batches USING (source, source_id) LEFT JOIN listings AS old USING (source, source_id),
    LATERAL (SELECT concat_ws(',',
        if(old.address_raw IS DISTINCT FROM new.address_raw, 'address_raw', NULL),
        if(old.price_original IS DISTINCT FROM new.price_original, 'price_original', NULL),
        if(old.price_uzs_normalized IS DISTINCT FROM new.price_uzs_normalized, 'price_uzs_normalized', NULL),
        if(old.status IS DISTINCT FROM new.status, 'status', NULL)) AS differing)
