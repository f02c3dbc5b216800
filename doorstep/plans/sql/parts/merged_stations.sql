SELECT id, name, struct_pack(lon, lat) AS location FROM {{ingest_stations}}
