WITH to_retire AS (SELECT * FROM listings)
SELECT id, source, source_id, status, updated_at, retired FROM {{retired_listings}}
