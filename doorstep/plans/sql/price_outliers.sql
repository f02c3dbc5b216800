WITH centred AS (
    SELECT *, ln(unit_price) - median(ln(unit_price)) OVER (PARTITION BY district, property_type, deal_type) AS excess
    FROM {{priced_listings}} WHERE district IS NOT NULL AND property_type IS NOT NULL AND deal_type IS NOT NULL
), spread AS (
    SELECT *, count(*) OVER peer AS peers, median(abs(excess)) OVER peer AS deviation
    FROM centred WINDOW peer AS (PARTITION BY district, property_type, deal_type)
)
SELECT id, unit_price, peers, excess / (1.4826 * deviation) AS score, if(excess < 0, 'low', 'high') AS side
FROM spread
WHERE peers >= 10 AND deviation > 1e-6 AND abs(score) > 3.5
