-- Amounts are whole cents and rates whole millionths, so that the arithmetic is exact.
WITH quotes AS (
    SELECT currency_code, rate_date, CAST(CAST(rate_to_uzs AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS rate
    FROM exchange_rates WHERE rate_to_uzs > 0 AND currency_code <> 'UZS'
), ads AS (
    SELECT *, {{currency_code currency_original}} AS currency, {{utc_day updated_at}} AS day,
        CAST(CAST(abs(price_original) AS DECIMAL(38, 2)) * 100 AS HUGEINT) AS cents
    FROM listings
), rated AS (
    SELECT ads.*, own.rate_date, cents * if(currency = 'UZS', 1000000, own.rate) AS product, dollar.rate AS usd_rate
    FROM ads
    ASOF LEFT JOIN quotes AS own ON own.currency_code = ads.currency AND ads.day >= own.rate_date
    ASOF LEFT JOIN (SELECT * FROM quotes WHERE currency_code = 'USD') AS dollar ON ads.day >= dollar.rate_date
)
SELECT id, currency, rate_date,
    TRY_CAST(sign(price_original) * ((product + 500000) // 1000000) * 0.01 AS DECIMAL(18, 2)) AS price_uzs,
    if(currency = 'USD', price_original,
        TRY_CAST(sign(price_original) * ((2 * product + usd_rate) // (2 * usd_rate)) * 0.01 AS DECIMAL(18, 2))) AS price_usd
FROM rated
