SELECT *, CAST(price_uzs_normalized AS DOUBLE) / CAST(living_area_m2 AS DOUBLE) AS unit_price
FROM listings
WHERE price_uzs_normalized > 0 AND living_area_m2 > 0
