SELECT id, lag(id) OVER series AS previous_id, CAST(row_number() OVER series AS INTEGER) AS posting,
    min(created_at) OVER series AS first_created_at, price / lag(price) OVER series AS price_ratio
FROM (
    SELECT *, {{normalized title}} AS heading, {{normalized address_raw}} AS address,
        CASE WHEN price_uzs_normalized > 0 THEN CAST(price_uzs_normalized AS DOUBLE) END AS price
    FROM listings
)
WHERE heading <> '' AND address <> ''
WINDOW series AS (PARTITION BY source, heading, address ORDER BY created_at, id)
QUALIFY posting > 1
