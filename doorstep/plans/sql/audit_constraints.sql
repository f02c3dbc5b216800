SELECT 'listings' AS table_name, unnest(['duplicate_key', 'null_required', 'too_long']) AS rule, unnest([
    count(id) - count(DISTINCT id) + count(source || source_id)
        - count(DISTINCT (source, source_id)) FILTER (source || source_id IS NOT NULL),
    count(*) FILTER (id || source || source_id || status || created_at || updated_at IS NULL),
    count(*) FILTER (length(source) > 50 OR length(source_id) > 100 OR length(currency_original) > 10 OR length(district) > 120
        OR greatest(length(property_type), length(status), length(deal_type), length(geocode_status)) > 20)]) AS violations
FROM listings
UNION ALL
SELECT 'exchange_rates', unnest(['duplicate_key', 'null_required', 'too_long']), unnest([
    count(id) - count(DISTINCT id) + count(currency_code || rate_date) - count(DISTINCT currency_code || rate_date),
    count(*) FILTER (id || currency_code || rate_to_uzs || rate_date || created_at IS NULL),
    count(*) FILTER (length(currency_code) > 8)])
FROM exchange_rates
UNION ALL
SELECT 'metro_stations', unnest(['duplicate_key', 'null_required']), unnest([
    count(id) - count(DISTINCT id), count(*) FILTER (id IS NULL OR name IS NULL OR location IS NULL)])
FROM metro_stations
UNION ALL
SELECT 'load_batches', unnest(['duplicate_key', 'null_required', 'too_long', 'overflow']), unnest([
    count(source_id) - count(DISTINCT (batch_id, source, source_id)) FILTER (NOT missing_key),
    count(*) FILTER (missing_key), count(*) FILTER (too_long), count(*) FILTER (overflow)])
FROM {{conform_batches}}
