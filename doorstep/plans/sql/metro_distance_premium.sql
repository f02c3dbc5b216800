SELECT deal_type, list_max(list_filter([0, 500, 1000, 2000, 5000], lambda edge: edge <= nearest_metro_meters)) AS band_from,
    count(*) AS listings, median(unit_price) AS median_unit_price, median(unit_price / usual) AS median_relative_price
FROM (
    SELECT *, median(unit_price) OVER (PARTITION BY district, deal_type) AS usual
    FROM {{priced_listings}}
    WHERE property_type = 'apartment' AND district IS NOT NULL AND deal_type IS NOT NULL AND nearest_metro_meters >= 0
)
GROUP BY 1, 2
