SELECT status, {{utc_month created_at}} AS month, count(*) AS listings, count(location) AS located,
    CAST(sum(price_uzs_normalized) AS DECIMAL(28, 2)) AS price_sum,
    min(created_at) AS first_created_at, max(updated_at) AS last_updated_at
FROM listings
GROUP BY ALL
