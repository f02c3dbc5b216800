SELECT crawl_id, page, fetched_at, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS offer
FROM (SELECT *, json_extract(doc, '$.data[*]') AS data FROM {{parsed_pages}} WHERE outcome = 'ok')
