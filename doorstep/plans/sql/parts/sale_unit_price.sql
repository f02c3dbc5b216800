CASE WHEN property_type = 'apartment' AND deal_type = 'sale' AND price_uzs_normalized > 0 AND living_area_m2 > 0
    THEN CAST(price_uzs_normalized AS DOUBLE) / CAST(living_area_m2 AS DOUBLE)
END
