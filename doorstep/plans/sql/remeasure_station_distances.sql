SELECT id, station_id IS NOT NULL AS remeasured, station_id, nearest_metro_meters AS stored_meters,
    coalesce(current_meters, nearest_metro_meters) AS nearest_metro_meters,
    if(station_id IS NULL, updated_at, {{run_time}}) AS updated_at
FROM listings LEFT JOIN {{stale_station_distances}} USING (id)
