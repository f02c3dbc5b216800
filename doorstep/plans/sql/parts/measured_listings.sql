-- Reads `to_measure` and `stations`.
SELECT ad.* REPLACE (
    coalesce(picked.meters, ad.nearest_metro_meters) AS nearest_metro_meters,
    if(picked.id IS NULL, ad.updated_at, {{run_time}}) AS updated_at), station_id, station_name
FROM to_measure AS ad LEFT JOIN {{picked_stations}} AS picked ON picked.id = if(ad.nearest_metro_meters IS NULL, ad.id, NULL)
