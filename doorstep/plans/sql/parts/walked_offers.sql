WITH judged AS MATERIALIZED {{judged_offers}}, listed AS (
    SELECT crawl_id, page, pos, list(struct_pack(name, value) ORDER BY param_pos) AS attributes
    FROM {{attribute_texts}} GROUP BY ALL
)
SELECT crawl_id, offer_id, page, pos, url, title, struct_pack(value := price_value, currency := price_currency) AS price,
    coalesce(attributes, []) AS params, page >= stop_page AS salvaged
FROM judged JOIN {{stop_pages}} USING (crawl_id) LEFT JOIN listed USING (crawl_id, page, pos)
WHERE reject_reason IS NULL AND page >= 1 AND page < lenient_stop_page
QUALIFY row_number() OVER (PARTITION BY crawl_id, offer_id ORDER BY page, pos) = 1
