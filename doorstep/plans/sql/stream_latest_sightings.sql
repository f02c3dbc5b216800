SELECT source, source_id, {{finite price_original}} AS price_original, currency_original, status,
    first_value(address_raw IGNORE NULLS) OVER newest_first AS address_raw,
    min(seen_at) OVER newest_first AS first_seen_at, seen_at AS last_seen_at
FROM {{distinct_sightings}}
WINDOW newest_first AS (
    PARTITION BY source, source_id ORDER BY seen_at DESC, batch_id DESC, pos DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER newest_first = 1
