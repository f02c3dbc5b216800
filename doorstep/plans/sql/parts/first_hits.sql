SELECT *, {{decimal_number hit ->> '$.lon'}} AS lon, {{decimal_number hit ->> '$.lat'}} AS lat,
    {{decimal_number hit ->> '$.importance'}} AS importance, {{json_string hit -> '$.display_name'}} AS display_name,
    {{json_string hit -> '$.address.country_code'}} AS country_code,
    list_filter(list_transform(list_transform(
        ['city_district', 'suburb', 'borough', 'county', 'town', 'city'],
        lambda part: {{json_string hit -> ('$.address.' || part)}}), lambda name: {{trimmed name}}), lambda name: name <> '')[1] AS district
FROM (SELECT *, doc -> '$[0]' AS hit FROM (SELECT *, {{json_document body}} AS doc FROM (SELECT DISTINCT * FROM geocode_responses)))
