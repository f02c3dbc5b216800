SELECT id, district, property_type,
    CAST(row_number() OVER (PARTITION BY district, property_type ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
    title, price_uzs_normalized, created_at
FROM listings
WHERE status = 'active'
QUALIFY rank <= 20
