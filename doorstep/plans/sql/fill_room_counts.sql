SELECT id, coalesce(room_count, word, triple) AS room_count,
    CASE WHEN room_count IS NOT NULL THEN 'stored' WHEN word > 0 THEN 'word' WHEN triple > 0 THEN 'triple' ELSE 'none' END AS origin
FROM (
    SELECT *, TRY_CAST(regexp_extract(lower(title), '(?:^|[^0-9])([1-9])[-х\s\x0b\x85\pZ]*(xona|хона|комн)', 1) AS SMALLINT) AS word,
        TRY_CAST(regexp_extract(title, '(?:^|[^0-9])([1-9])/[0-9]+/[0-9]+', 1) AS SMALLINT) AS triple
    FROM listings
)
