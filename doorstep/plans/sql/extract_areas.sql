SELECT crawl_id, pos, land_area_sotix, living_area_m2 FROM {{clean_listings}}
