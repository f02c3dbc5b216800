SELECT query_text, lookup_id, verdict, if(verdict = 'accepted', lon, NULL) AS lon, if(verdict = 'accepted', lat, NULL) AS lat,
    if(verdict = 'accepted', district, NULL) AS district
FROM (SELECT *, {{hit_verdict 5e-2}} AS verdict FROM {{first_hits}})
QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY query_text)
