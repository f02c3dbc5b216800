WITH seeds AS (
    SELECT *, regexp_extract(coalesce(category_url, ''), '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?',
            ['scheme', 'host', 'path', 'query']) AS url,
        category_id IS NOT NULL OR starts_with(url['path'], '/api/') AS usable
    FROM crawls WHERE max_pages >= 1
), given AS (
    SELECT crawl_id, coalesce(try(url_decode(pair[1])), pair[1]) AS key,
        arg_max(coalesce(try(url_decode(rest)), rest), place) AS value
    FROM (
        SELECT *, string_split(text, '=') AS pair, regexp_replace(text, '^[^=]*=?', '') AS rest
        FROM seeds, unnest(string_split(replace(url.query, '+', ' '), '&')) WITH ORDINALITY AS pairs(text, place)
        WHERE text <> ''
    )
    GROUP BY ALL
), requests AS (
    SELECT seeds.*, CAST(unnest(range(1, if(usable, max_pages, 1) + 1)) AS INTEGER) AS page,
        coalesce(TRY_CAST(regexp_extract({{trimmed given.value}}, '^[+-]?[0-9]+$') AS HUGEINT), 40) AS page_size
    FROM seeds LEFT JOIN given ON given.crawl_id = seeds.crawl_id AND given.key = 'limit'
), candidates AS (
    SELECT crawl_id, page, 1 AS strength, 'limit' AS key, '40' AS value FROM requests
    UNION ALL SELECT crawl_id, page, 1, 'offset', CAST((page - 1) * page_size AS VARCHAR) FROM requests
    UNION ALL SELECT crawl_id, page, 2, key, value FROM requests JOIN given USING (crawl_id)
    UNION ALL SELECT crawl_id, page, 3, 'page', CAST(page AS VARCHAR) FROM requests
    UNION ALL SELECT crawl_id, page, 3, 'category_id', CAST(category_id AS VARCHAR) FROM requests WHERE category_id IS NOT NULL
), chosen AS (
    SELECT crawl_id, page, string_agg(key || '=' || value, '&' ORDER BY key) AS params
    FROM (SELECT crawl_id, page, key, arg_max(value, strength) AS value FROM candidates GROUP BY ALL)
    GROUP BY ALL
)
SELECT crawl_id, page,
    CASE WHEN usable THEN coalesce(nullif(lower(url.scheme), ''), 'https') || '://'
        || coalesce(nullif(url.host, ''), 'www.board.example') || '/api/v1/offers/' END AS endpoint,
    CASE WHEN usable THEN params END AS params, CASE WHEN NOT usable THEN 'category_required' END AS error
FROM requests JOIN chosen USING (crawl_id, page)
