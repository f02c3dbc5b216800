SELECT * FROM {{ingest_listings}}
