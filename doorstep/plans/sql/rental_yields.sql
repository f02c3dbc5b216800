SELECT district, room_count, count(*) FILTER (deal_type = 'sale') AS sale_listings, count(*) FILTER (deal_type = 'rent') AS rent_listings,
    median(unit_price) FILTER (deal_type = 'sale') AS sale_unit_price, median(unit_price) FILTER (deal_type = 'rent') AS rent_unit_price,
    12 * rent_unit_price / sale_unit_price AS gross_yield
FROM {{priced_listings}}
WHERE property_type = 'apartment' AND district IS NOT NULL AND room_count IS NOT NULL
GROUP BY district, room_count
HAVING sale_listings > 0 AND rent_listings > 0
