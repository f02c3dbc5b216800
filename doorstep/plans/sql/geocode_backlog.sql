WITH to_geocode AS (
    SELECT * FROM listings WHERE {{is_geocode_candidate}}
), queued AS (
    SELECT query_text, count(*) AS waiting, min(created_at) AS oldest_created_at
    FROM {{geocode_queries}} LEFT JOIN {{judge_geocode_hits}} USING (query_text)
    WHERE query_text IS NOT NULL AND coalesce(verdict, 'failed') = 'failed'
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT lookup_id) FROM geocode_responses WHERE query_text = queued.query_text) AS lookups,
    row_number() OVER (ORDER BY waiting DESC, oldest_created_at, query_text) AS rank
FROM queued
