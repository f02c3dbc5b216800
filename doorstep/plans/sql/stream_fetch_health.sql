WITH requests AS (
    SELECT 'pages' AS service, fetched_at AS sent_at, http_status FROM (SELECT DISTINCT * FROM page_attempts)
    UNION ALL SELECT 'probes', probed_at, http_status FROM (SELECT DISTINCT * FROM probe_attempts)
    UNION ALL SELECT 'geocoder', fetched_at, http_status FROM (SELECT DISTINCT * FROM geocode_responses)
)
SELECT service, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS requests,
    count(*) FILTER (http_status // 100 = 2) AS succeeded, count(*) FILTER (http_status IN (403, 429)) AS throttled,
    count(*) FILTER (http_status // 100 = 5) AS server_errors, count(*) FILTER (http_status IS NULL) AS transport_errors,
    count(*) FILTER (http_status // 100 NOT IN (2, 5) AND http_status NOT IN (403, 429)) AS other_answers
FROM requests
GROUP BY ALL
