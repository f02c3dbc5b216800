CASE
    WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE OR doc IS NULL THEN 'failed'
    WHEN json_type(hit) IS DISTINCT FROM 'OBJECT' THEN 'no_hit'
    WHEN json_type(hit, '$.address') IS DISTINCT FROM 'OBJECT' THEN 'no_address'
    WHEN lower(country_code) <> 'uz' THEN 'country'
    WHEN importance < $value THEN 'importance'
    WHEN list_has_any({{address_words query_text}}, {{address_words display_name}}) IS NOT TRUE THEN 'no_overlap'
    WHEN lon IS NULL OR lat IS NULL THEN 'coordinates'
    ELSE 'accepted'
END
