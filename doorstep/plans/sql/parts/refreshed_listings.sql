WITH batches AS {{crawled_batches}}, to_retire AS {{merged_listings}}, to_geocode AS {{retired_listings}},
    to_measure AS MATERIALIZED {{geocoded_listings}}, stations AS {{merged_stations}}
SELECT * FROM {{measured_listings}}
