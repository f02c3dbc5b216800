WITH seen AS (
    SELECT source, source_id, first(currency_original ORDER BY batch_id, pos) AS first_currency,
        last(currency_original ORDER BY batch_id, pos) AS latest_currency, last(price_original ORDER BY batch_id, pos) AS price
    FROM {{distinct_sightings}} GROUP BY ALL
)
SELECT source, source_id, if(id IS NULL, first_currency, currency_original) AS kept_currency, latest_currency,
    {{finite price}} AS latest_price, id IS NOT NULL AS stored
FROM seen LEFT JOIN listings USING (source, source_id)
WHERE latest_currency IS NOT NULL AND {{currency_code latest_currency}} IS DISTINCT FROM {{currency_code kept_currency}}
