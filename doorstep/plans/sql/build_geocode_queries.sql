WITH to_geocode AS {{geocode_candidates}}
SELECT id, city, query_text FROM {{geocode_queries}}
