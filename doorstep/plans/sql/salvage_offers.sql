SELECT crawl_id, offer_id, page, pos, url, title, price.value AS price_value, price.currency AS price_currency,
    coalesce(array_to_string(list_transform(params, lambda param: concat_ws('=', param.name, param.value)), '; '), '') AS params,
    salvaged
FROM {{walked_offers}}
