SELECT * FROM {{distinct_sightings}} WHERE currency_original IS NOT NULL AND isfinite(price_original) AND price_original > 0
