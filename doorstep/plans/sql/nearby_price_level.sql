WITH flats AS (
    SELECT * FROM {{priced_listings}} WHERE property_type = 'apartment' AND deal_type = 'sale' AND location IS NOT NULL
)
SELECT a.id, a.unit_price, count(*) - 1 AS neighbours, exp(avg(ln(b.unit_price)) FILTER (a.id <> b.id)) AS local_unit_price,
    a.unit_price / local_unit_price AS ratio
FROM flats AS a, flats AS b
WHERE {{meters_from_a_to_b}} <= 500
GROUP BY a.id, a.unit_price
