SELECT id, coalesce(by_address, by_title, 'Tashkent') AS city,
    CASE WHEN by_address IS NOT NULL THEN 'address' WHEN by_title IS NOT NULL THEN 'title' ELSE 'default' END AS origin
FROM (SELECT id, {{named_city address_raw}} AS by_address, {{named_city title}} AS by_title FROM listings)
