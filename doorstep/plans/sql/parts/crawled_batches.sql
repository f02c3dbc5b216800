WITH offers AS (SELECT * FROM {{walked_offers}} WHERE NOT salvaged)
SELECT crawl_id AS batch_id, * FROM {{cleaned_offers}}
