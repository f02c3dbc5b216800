-- Reads `offers`.
WITH texts AS (
    SELECT *, lower({{trimmed property_type}}) AS kind,
        array_to_string([title] || list_transform(params, lambda param: param.value), ' ') AS text,
        CASE WHEN price.value = 0 OR abs(price.value) >= 1e-4 AND abs(price.value) < 1e16
            THEN CAST(abs(price.value) AS VARCHAR) END AS price_token,
        lower(coalesce(price.currency, '')) AS words
    FROM offers JOIN crawls USING (crawl_id)
), tokens AS (
    SELECT *, {{token_value price_token}} * {{label_multiplier words}} AS amount, {{label_currency words}} AS currency,
        regexp_extract(text, '(?i)([0-9]+(?:[\s\x0b\x85\pZ.,][0-9]+)*)[\s\x0b\x85\pZ]*'
            || '(sotix|sotka|sot|сотка|соток|сотки)($|[^\pL\pN_])', 1) AS land,
        regexp_extract(text, '(?i)([0-9]+(?:[\s\x0b\x85\pZ.,][0-9]+)*)[\s\x0b\x85\pZ]*'
            || '(kv\.?[\s\x0b\x85\pZ]*m|кв\.?[\s\x0b\x85\pZ]*м|m2|м2)($|[^\pL\pN_])', 1) AS living,
        list_transform({{number_tokens text}}, lambda token: {{token_value token}}) AS numbers
    FROM texts
)
SELECT crawl_id, pos, 'board' AS source, CAST(offer_id AS VARCHAR) AS source_id, property_type, title,
    amount AS price_original, currency AS currency_original,
    CASE currency WHEN 'UZS' THEN amount WHEN 'USD' THEN amount * usd_to_uzs_rate END AS price_uzs_normalized,
    CASE WHEN kind IN ('house', 'land') THEN {{token_value land}} END AS land_area_sotix,
    CASE
        WHEN living <> '' THEN {{token_value living}}
        WHEN kind = 'apartment' THEN list_max(list_filter(numbers, lambda number: number BETWEEN 10 AND 500))
    END AS living_area_m2,
    {{address_attribute}} AS address_raw, default_status AS status
FROM tokens
