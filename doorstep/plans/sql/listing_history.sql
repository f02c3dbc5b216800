WITH states AS (
    SELECT * REPLACE ({{finite price_original}} AS price_original) FROM {{distinct_sightings}}
), marked AS (
    SELECT *, (price_original, currency_original, status) IS DISTINCT FROM lag((price_original, currency_original, status))
        OVER (PARTITION BY source, source_id ORDER BY seen_at, batch_id, pos) AS changed
    FROM states
), runs AS (
    SELECT source, source_id, version, price_original, currency_original, status, min(seen_at) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY source, source_id ORDER BY seen_at, batch_id, pos) AS INTEGER) AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (sightings), lead(valid_from) OVER (PARTITION BY source, source_id ORDER BY version) AS valid_to, sightings
FROM runs
