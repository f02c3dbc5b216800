WITH attributes AS (
    SELECT offer_id, lower({{trimmed param.name}}) AS name, nullif({{trimmed param.value}}, '') AS value
    FROM (SELECT offer_id, unnest(params) AS param FROM (SELECT DISTINCT * FROM raw_offers))
), commonest AS (
    SELECT name, value AS top_value, count(*) AS uses FROM attributes WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY uses DESC, value) = 1
)
SELECT name, count(*) AS occurrences, count(DISTINCT offer_id) AS offers, count(*) - count(value) AS blank_values,
    count(DISTINCT value) AS distinct_values, top_value, coalesce(uses, 0) AS top_count
FROM attributes LEFT JOIN commonest USING (name)
GROUP BY name, top_value, uses
