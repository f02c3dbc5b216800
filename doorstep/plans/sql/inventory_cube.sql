SELECT CAST(grouping(source, status, property_type, month) AS INTEGER) AS rolled_up, source, status, property_type, month,
    count(*) AS listings, count(price_uzs_normalized) AS priced, CAST(sum(price_uzs_normalized) AS DECIMAL(28, 2)) AS price_sum,
    count(DISTINCT district) AS districts
FROM (SELECT *, {{utc_month created_at}} AS month FROM listings)
GROUP BY CUBE (source, status, property_type, month)
HAVING count(*) > 0
