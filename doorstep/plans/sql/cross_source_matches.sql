WITH homes AS (
    SELECT * REPLACE (CAST(price_uzs_normalized AS DECIMAL(24, 2)) AS price_uzs_normalized)
    FROM {{priced_listings}} WHERE location IS NOT NULL
)
SELECT a.id, b.id AS match_id, CAST(abs(a.price_uzs_normalized - b.price_uzs_normalized) AS DECIMAL(18, 2)) AS price_gap,
    CAST(abs(a.living_area_m2 - b.living_area_m2) AS DECIMAL(12, 2)) AS area_gap,
    CAST(round_even({{meters_from_a_to_b}}, 0) AS INTEGER) AS meters
FROM homes AS a JOIN homes AS b USING (property_type)
WHERE a.source <> 'board' AND b.source = 'board' AND {{meters_from_a_to_b}} <= 100
    AND area_gap <= a.living_area_m2 * 0.02 AND price_gap <= a.price_uzs_normalized * 0.05
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY price_gap, area_gap, b.id) = 1
