SELECT DISTINCT crawl_id, pos, {{address_attribute}} AS address_raw FROM raw_offers
