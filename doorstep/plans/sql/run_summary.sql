SELECT 'ingest' AS job, 'rows_loaded' AS counter, count(*) AS value FROM {{fetch_offers}}
UNION ALL
SELECT 'stations', unnest(['stations_fetched', 'rows_upserted']), count(*) FROM {{ingest_stations}} WHERE action <> 'kept'
UNION ALL
SELECT unnest(['retire', 'retire', 'geocode', 'geocode', 'geocode', 'distances']),
    unnest(['active_ids_checked', 'rows_deactivated', 'listings_checked', 'rows_geocoded', 'rows_marked_not_found', 'rows_updated']),
    unnest([count(*) FILTER (was_active), count(*) FILTER (retired), count(*) FILTER (outcome <> 'skipped'),
        count(*) FILTER (outcome = 'geocoded'), count(*) FILTER (outcome = 'not_found'), count(station_id)])
FROM {{refreshed_listings}}
