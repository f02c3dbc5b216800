-- Reads `judged`.
WITH RECURSIVE attributes AS (
    SELECT crawl_id, page, pos, CAST(generate_subscripts(params, 1) - 1 AS INTEGER) AS param_pos, unnest(params) AS param
    FROM judged WHERE reject_reason IS NULL
), parts AS (
    SELECT crawl_id, page, pos, param_pos, CAST([] AS BIGINT[]) AS path, param -> '$.value' AS part FROM attributes
    UNION ALL
    SELECT crawl_id, page, pos, param_pos, path || [generate_subscripts(inside, 1)], unnest(inside)
    FROM (
        SELECT *, CASE WHEN json_type(part) = 'ARRAY' THEN json_extract(part, '$[*]')
            ELSE list_filter([coalesce(part -> '$.label', part -> '$.value')], lambda held: held IS NOT NULL) END AS inside
        FROM parts
    )
), leaves AS (
    SELECT *, CASE
        WHEN json_type(part) = 'ARRAY' OR coalesce(part -> '$.label', part -> '$.value') IS NOT NULL THEN NULL
        WHEN json_type(part) = 'BOOLEAN' THEN CASE WHEN CAST(part AS BOOLEAN) THEN 'True' ELSE 'False' END
        WHEN json_type(part) = 'DOUBLE' THEN regexp_replace(part ->> '$', '\.0$', '')
        ELSE part ->> '$'
    END AS text
    FROM parts
), texts AS (
    SELECT crawl_id, page, pos, param_pos, CASE
        WHEN bool_or(json_type(part) = 'ARRAY') THEN coalesce(string_agg(nullif(text, ''), ', ' ORDER BY path), '')
        ELSE max(text)
    END AS value
    FROM leaves GROUP BY ALL
)
SELECT crawl_id, page, pos, param_pos, coalesce(param -> '$.name', param -> '$.key') ->> '$' AS name, value
FROM attributes JOIN texts USING (crawl_id, page, pos, param_pos)
