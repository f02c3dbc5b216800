SELECT lookup_id, query_text, http_status, lon, lat, importance, display_name, country_code, district
FROM {{first_hits}}
WHERE json_type(hit) = 'OBJECT'
