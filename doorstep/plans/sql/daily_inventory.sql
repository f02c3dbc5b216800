WITH stays AS (
    SELECT district, {{utc_day created_at}} AS came,
        CASE WHEN status <> 'active' THEN greatest(came, {{utc_day updated_at}}) END AS went
    FROM listings
), calendar AS (
    SELECT CAST(unnest(generate_series(min(came), greatest(max(came), max(went)), INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT district, day, count(*) FILTER (came = day) AS added, count(*) FILTER (went = day) AS removed,
    count(*) FILTER (came <= day AND (went IS NULL OR went > day)) AS on_market
FROM stays, calendar
GROUP BY ALL
