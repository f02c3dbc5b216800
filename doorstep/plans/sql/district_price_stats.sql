SELECT district, property_type, deal_type, count(*) AS listings, median(CAST(price_uzs_normalized AS DOUBLE)) AS median_price,
    quantile_cont(unit_price, 0.25) AS p25_unit_price, median(unit_price) AS median_unit_price,
    quantile_cont(unit_price, 0.75) AS p75_unit_price
FROM {{priced_listings}}
WHERE status = 'active'
GROUP BY ALL
