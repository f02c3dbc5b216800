WITH seen AS (
    SELECT source, source_id, last(address_raw ORDER BY batch_id, pos) AS new_address
    FROM load_batches WHERE address_raw IS NOT NULL GROUP BY ALL
), to_geocode AS (
    SELECT id, title, listings.address_raw AS old_address, new_address AS address_raw
    FROM listings JOIN seen USING (source, source_id)
    WHERE source = 'board' AND (location IS NOT NULL OR geocode_status = 'not_found')
)
SELECT id, old_address, address_raw AS new_address, query_text
FROM {{geocode_queries}}
WHERE {{normalized address_raw}} <> '' AND {{normalized address_raw}} IS DISTINCT FROM {{normalized old_address}}
