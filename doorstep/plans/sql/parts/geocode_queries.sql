-- Reads `to_geocode`.
SELECT * EXCLUDE (base), base
    || if(contains(lower(base), lower(city)), '', ', ' || city)
    || if(regexp_matches(lower(base), 'uzbekistan|o''zbekiston'), '', ', Uzbekistan') AS query_text
FROM (
    SELECT *, nullif({{trimmed coalesce(nullif(address_raw, ''), title)}}, '') AS base,
        coalesce({{named_city address_raw}}, {{named_city title}}, 'Tashkent') AS city
    FROM to_geocode
)
