WITH asked AS {{asking_prices}}, latest AS (
    SELECT * FROM asked QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY seen_at DESC, batch_id DESC, pos DESC) = 1
), peak AS (
    SELECT * FROM asked
    QUALIFY row_number() OVER (PARTITION BY source, source_id, currency_original ORDER BY price_original DESC, seen_at DESC) = 1
)
SELECT source, source_id, currency_original AS currency, latest.price_original AS price, peak.price_original AS peak_price,
    1 - price / peak_price AS drop_share, peak.seen_at AS peak_seen_at, latest.seen_at AS last_seen_at
FROM latest JOIN peak USING (source, source_id, currency_original)
WHERE latest.status = 'active' AND 10 * price <= 9 * peak_price
