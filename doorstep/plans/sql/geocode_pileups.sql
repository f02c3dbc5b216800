WITH located AS (
    SELECT location.lon AS lon, location.lat AS lat, nullif({{normalized address_raw}}, '') AS address
    FROM listings WHERE location IS NOT NULL
)
SELECT lon, lat, count(*) AS listings, count(*) / (SELECT count(*) FROM located) AS share, count(DISTINCT address) AS addresses,
    first(address ORDER BY uses DESC, address) AS top_address
FROM (SELECT *, count(address) OVER (PARTITION BY lon, lat, address) AS uses FROM located)
GROUP BY lon, lat
HAVING count(*) >= 5
