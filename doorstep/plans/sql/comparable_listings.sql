WITH homes AS (
    SELECT * FROM listings WHERE status = 'active' AND location IS NOT NULL AND price_uzs_normalized > 0
), pairs AS (
    SELECT a.id, b.id AS comparable_id, CAST(round_even({{meters_from_a_to_b}}, 0) AS INTEGER) AS meters,
        CAST(a.price_uzs_normalized AS DOUBLE) / CAST(b.price_uzs_normalized AS DOUBLE) AS price_ratio
    FROM homes AS a JOIN homes AS b USING (property_type, deal_type, room_count)
    WHERE a.id <> b.id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY meters, comparable_id) AS INTEGER) AS rank, comparable_id, meters, price_ratio
FROM pairs
WHERE meters <= 2000
QUALIFY rank <= 5
