WITH objects AS (
    SELECT * FROM {{page_elements}} WHERE json_type(offer) = 'OBJECT'
)
SELECT member.key AS field, CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS offers, count(*) / (SELECT count(*) FROM objects) AS share,
    {{utc_day min(fetched_at)}} AS first_day, {{utc_day max(fetched_at)}} AS last_day
FROM objects, json_each(offer) AS member
GROUP BY 1, 2
