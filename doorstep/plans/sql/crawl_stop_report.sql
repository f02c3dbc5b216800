WITH judged AS MATERIALIZED {{judged_offers}}, stops AS {{stop_pages}}, page_counts AS (
    SELECT crawl_id, stop_page, max(outcome) FILTER (page = stop_page) AS outcome,
        count(*) FILTER (page < 1 OR page >= stop_page) AS pages_unused
    FROM {{parsed_pages}} JOIN stops USING (crawl_id) GROUP BY ALL
), offer_counts AS (
    SELECT crawl_id, count(DISTINCT offer_id) FILTER (page >= 1 AND page < stop_page) AS offers_kept,
        count(*) FILTER (page >= 1 AND page < stop_page) AS offers_seen,
        count(reject_reason) FILTER (page = stop_page) AS rejected
    FROM stops LEFT JOIN judged USING (crawl_id) GROUP BY ALL
)
SELECT crawl_id, CASE
        WHEN stop_page > max_pages THEN 'max_pages'
        WHEN outcome IS DISTINCT FROM 'ok' THEN coalesce(outcome, 'missing')
        ELSE if(rejected > 0, 'invalid_offer', 'no_new_ids')
    END AS stop_reason,
    CAST(if(stop_page > max_pages, NULL, stop_page) AS INTEGER) AS stop_page, page_counts.stop_page - 1 AS pages_kept,
    offers_kept, offers_seen - offers_kept AS repeats_dropped, pages_unused
FROM page_counts JOIN offer_counts USING (crawl_id) JOIN crawls USING (crawl_id)
