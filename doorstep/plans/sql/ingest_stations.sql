WITH elements AS (
    SELECT response_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS element
    FROM (SELECT response_id, json_extract({{json_document body}}, '$.elements[*]') AS listed FROM station_responses)
), fetched AS (
    SELECT * FROM (
        SELECT *, {{json_whole_number element -> '$.id'}} AS id, {{trimmed element ->> '$.tags.name'}} AS name,
            {{decimal_number element ->> '$.lon'}} AS lon, {{decimal_number element ->> '$.lat'}} AS lat
        FROM elements WHERE (element ->> '$.type') = 'node' AND json_type(element, '$.tags.name') = 'VARCHAR'
    )
    WHERE id IS NOT NULL AND name <> '' AND isfinite(lon) AND isfinite(lat)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, place DESC) = 1
)
SELECT id, name, lon, lat, if(id IN (SELECT id FROM metro_stations), 'updated', 'inserted') AS action FROM fetched
UNION ALL
SELECT id, name, location.lon, location.lat, 'kept' FROM metro_stations ANTI JOIN fetched USING (id)
