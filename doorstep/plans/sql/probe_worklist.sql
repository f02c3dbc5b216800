WITH sweeps AS (
    SELECT source_id, count(DISTINCT sweep_id) AS swept FROM probe_attempts GROUP BY ALL
), alive AS (
    SELECT source_id, count(*) AS clear, max(probed_at) AS last_alive_at
    FROM {{decided_probes}} WHERE http_status BETWEEN 200 AND 299 GROUP BY ALL
)
SELECT source_id, coalesce(swept, 0) AS probes, coalesce(swept, 0) - coalesce(clear, 0) AS unclear_probes, last_alive_at,
    row_number() OVER (ORDER BY last_alive_at NULLS FIRST, source_id) AS rank
FROM {{active_listing_ids}} ANTI JOIN {{find_gone_listings}} USING (source_id)
LEFT JOIN sweeps USING (source_id) LEFT JOIN alive USING (source_id)
