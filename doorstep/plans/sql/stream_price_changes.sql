WITH fresh AS (
    SELECT * FROM {{asking_prices}} QUALIFY seen_at = max(seen_at) OVER (PARTITION BY source, source_id ORDER BY batch_id, pos)
)
SELECT batch_id, pos, source, source_id, seen_at, currency_original AS currency,
    lag(price_original) OVER arrival AS old_price, price_original AS new_price
FROM fresh
WINDOW arrival AS (PARTITION BY source, source_id ORDER BY batch_id, pos)
QUALIFY old_price <> new_price AND currency_original = lag(currency_original) OVER arrival
