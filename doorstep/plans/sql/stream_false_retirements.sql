SELECT sweep_id, source_id, attempt, probed_at, min(seen_at) AS seen_again_at, count(*) AS sightings
FROM (SELECT DISTINCT * FROM probe_attempts) JOIN {{distinct_sightings}} USING (source_id)
WHERE http_status = 404 AND source = 'board' AND status = 'active' AND seen_at > probed_at AND seen_at <= probed_at + INTERVAL 72 HOUR
GROUP BY ALL
