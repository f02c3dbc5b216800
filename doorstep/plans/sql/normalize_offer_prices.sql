SELECT crawl_id, page, pos, price_value, price_currency, origin FROM {{judged_offers}} WHERE reject_reason IS NULL
