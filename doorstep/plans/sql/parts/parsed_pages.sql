WITH deciding AS (
    SELECT * FROM page_attempts
    WHERE attempt BETWEEN 1 AND 3 AND http_status NOT IN (403, 429) AND http_status NOT BETWEEN 500 AND 599
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY attempt) = 1
), parsed AS (
    SELECT *, {{json_document body}} AS doc FROM deciding
)
SELECT crawl_id, page, attempt, http_status, fetched_at, doc, CASE
    WHEN attempt IS NULL THEN 'exhausted'
    WHEN http_status NOT BETWEEN 200 AND 299 THEN 'refused'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR json_type(doc, '$.data') <> 'ARRAY'
        OR json_type(doc, '$.metadata') <> 'OBJECT' THEN 'malformed'
    WHEN coalesce(json_array_length(doc, '$.data'), 0) = 0 THEN 'empty'
    ELSE 'ok'
END AS outcome
FROM (SELECT DISTINCT crawl_id, page FROM page_attempts) LEFT JOIN parsed USING (crawl_id, page)
