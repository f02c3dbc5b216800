SELECT * FROM {{retire_listings}}
