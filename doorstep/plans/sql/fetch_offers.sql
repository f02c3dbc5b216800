SELECT * EXCLUDE (salvaged) FROM {{salvage_offers}} WHERE NOT salvaged
