WITH to_geocode AS (
    SELECT * FROM listings WHERE {{is_geocode_candidate}}
), thresholds AS (
    SELECT unnest([0, 2, 5, 10, 20, 40]) AS threshold_percent
), verdicts AS (
    SELECT threshold_percent, query_text, {{hit_verdict threshold_percent / 100}} AS verdict
    FROM {{first_hits}}, thresholds
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY query_text)
)
SELECT threshold_percent, count(id) FILTER (verdict = 'accepted') AS geocoded,
    count(id) FILTER (query_text IS NULL OR verdict NOT IN ('accepted', 'failed')) AS not_found,
    count(query_text) FILTER (coalesce(verdict, 'failed') = 'failed') AS pending
FROM thresholds LEFT JOIN {{geocode_queries}} ON true LEFT JOIN verdicts USING (threshold_percent, query_text)
GROUP BY ALL
