WITH marked AS (
    SELECT *, coalesce({{trimmed district}}, '') = '' AS missing FROM listings
), tallies AS (
    SELECT a.id, b.district AS winner, count(*) AS votes, CAST(sum(count(*)) OVER (PARTITION BY a.id) AS BIGINT) AS voters
    FROM marked a, marked b
    WHERE a.missing AND NOT b.missing AND a.location IS NOT NULL AND b.location IS NOT NULL
        AND {{meters_from_a_to_b}} <= 500
    GROUP BY a.id, b.district
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.district) = 1
)
SELECT id, coalesce(winner, district) AS district,
    CASE WHEN NOT missing THEN 'stored' WHEN votes > 0 THEN 'nearby' ELSE 'none' END AS origin, votes, voters,
    if(votes > 0, {{run_time}}, updated_at) AS updated_at
FROM marked LEFT JOIN tallies USING (id)
