WITH flats AS (
    SELECT district, {{utc_month created_at}} AS month, unit_price
    FROM {{priced_listings}} WHERE property_type = 'apartment' AND deal_type = 'sale' AND district IS NOT NULL
), monthly AS (
    SELECT district, month, count(*) AS listings, median(unit_price) AS median_unit_price FROM flats GROUP BY ALL
)
SELECT now.*, now.median_unit_price / before.median_unit_price AS month_ratio, (
    SELECT median(unit_price) FROM flats
    WHERE flats.district = now.district AND flats.month BETWEEN now.month - INTERVAL 2 MONTH AND now.month) AS median_3m
FROM monthly AS now LEFT JOIN monthly AS before ON before.district = now.district AND before.month = now.month - INTERVAL 1 MONTH
