SELECT id, title, address_raw FROM listings WHERE {{is_geocode_candidate}}
