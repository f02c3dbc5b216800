SELECT id, CAST(place - 1 AS INTEGER) AS pos, token, {{token_value token}} AS value
FROM (
    SELECT id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM (SELECT id, {{number_tokens description}} AS tokens FROM listings)
)
