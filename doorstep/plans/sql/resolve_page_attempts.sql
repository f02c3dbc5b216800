SELECT crawl_id, page, outcome, attempt, http_status,
    CAST(if(outcome = 'ok', json_array_length(doc, '$.data'), 0) AS INTEGER) AS offers
FROM {{parsed_pages}}
