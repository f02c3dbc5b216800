WITH gaps AS (
    SELECT *, epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY source, source_id ORDER BY seen_at)) AS gap
    FROM {{distinct_sightings}}
)
SELECT source, source_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (gap > 72 * 3600000000) OVER (PARTITION BY source, source_id ORDER BY seen_at) AS spell FROM gaps)
GROUP BY source, source_id, spell
