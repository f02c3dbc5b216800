SELECT crawl_id, page, pos, if(reject_reason IS NULL, offer_id, NULL) AS offer_id,
    if(reject_reason IS NULL, url, NULL) AS url, if(reject_reason IS NULL, title, NULL) AS title, reject_reason
FROM {{judged_offers}}
