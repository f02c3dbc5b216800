SELECT lookup_id, CAST(len(asked) AS INTEGER) AS query_tokens, CAST(len(named) AS INTEGER) AS name_tokens,
    coalesce(array_to_string(list_sort(list_intersect(asked, named)), ' '), '') AS shared_tokens
FROM (SELECT *, {{address_words query_text}} AS asked, {{address_words display_name}} AS named FROM {{first_hits}})
WHERE display_name IS NOT NULL
