-- Reads `judged`.
WITH walk AS (
    SELECT crawl_id, max_pages, unnest(range(1, greatest(max_pages, 0) + 2)) AS page FROM crawls
), contents AS (
    SELECT crawl_id, page, bool_or(reject_reason IS NOT NULL) AS spoiled, bool_or(reject_reason IS NULL AND page = debut) AS fresh
    FROM (SELECT *, min(page) FILTER (reject_reason IS NULL AND page >= 1) OVER (PARTITION BY crawl_id, offer_id) AS debut FROM judged)
    GROUP BY ALL
)
SELECT crawl_id, min(page) FILTER (page > max_pages OR fresh IS NOT TRUE OR spoiled) AS stop_page,
    min(page) FILTER (page > max_pages OR fresh IS NOT TRUE) AS lenient_stop_page
FROM walk LEFT JOIN contents USING (crawl_id, page)
GROUP BY crawl_id
