-- Reads `to_geocode`.
SELECT * EXCLUDE (answer, city, query_text) REPLACE (
    if(outcome = 'geocoded', struct_pack(lon := answer.lon, lat := answer.lat), location) AS location,
    if(outcome = 'geocoded', coalesce(answer.district, district), district) AS district,
    if(outcome = 'geocoded', NULL, nearest_metro_meters) AS nearest_metro_meters,
    if(outcome IN ('geocoded', 'not_found'), outcome, geocode_status) AS geocode_status,
    if(outcome IN ('geocoded', 'not_found'), {{run_time}}, updated_at) AS updated_at)
FROM (
    SELECT asked.*, answer, CASE
        WHEN NOT {{is_geocode_candidate}} THEN 'skipped'
        WHEN answer.verdict = 'accepted' THEN 'geocoded'
        WHEN asked.query_text IS NULL OR answer.verdict <> 'failed' THEN 'not_found'
        ELSE 'pending'
    END AS outcome
    FROM {{geocode_queries}} AS asked LEFT JOIN {{judge_geocode_hits}} AS answer ON answer.query_text = asked.query_text
)
