WITH members AS (
    SELECT *, coalesce(offer -> '$.id', offer -> '$.sku') AS id_json, offer -> '$.price' AS price,
        coalesce(json_type(offer, '$.price'), 'NULL') AS price_type, json_extract(offer, '$.params[*]') AS params,
        {{json_string offer -> '$.relative_url'}} AS relative
    FROM {{page_elements}}
), holders AS (
    SELECT *, list_filter(params, lambda param: (param ->> '$.name') = 'Цена')[1] AS attribute,
        coalesce(CAST(price -> '$.arrange' AS VARCHAR) = 'true', false) AS arranged, CASE
            WHEN price_type = 'NULL' THEN attribute -> '$.value'
            WHEN price_type <> 'OBJECT' THEN price
            WHEN NOT arranged THEN coalesce(price -> '$.value', price -> '$.amount', price -> '$.price')
        END AS holder
    FROM members
), resolved AS (
    SELECT *, {{json_whole_number id_json}} AS offer_id, {{json_string offer -> '$.title'}} AS title,
        CASE
            WHEN (offer ->> '$.url') <> '' THEN {{json_string offer -> '$.url'}}
            WHEN json_type(offer, '$.full_url') <> 'NULL' THEN {{json_string offer -> '$.full_url'}}
            WHEN relative LIKE 'http://%' OR relative LIKE 'https://%' THEN relative
            ELSE 'https://www.board.example' || CASE WHEN relative LIKE '/%' THEN '' ELSE '/' END || relative
        END AS url,
        CASE WHEN json_type(holder) = 'OBJECT' THEN coalesce(holder -> '$.value', holder -> '$.label') ELSE holder END AS amount,
        CASE WHEN NOT arranged THEN coalesce(holder -> '$.currency', price -> '$.currency') END AS currency
    FROM holders
)
SELECT crawl_id, page, pos, offer_id, url, title, params, {{json_string currency}} AS price_currency,
    CASE
        WHEN json_type(amount) = 'VARCHAR' THEN {{decimal_number translate(amount ->> '$', ', ', '.')}}
        WHEN json_type(amount) NOT IN ('ARRAY', 'OBJECT') THEN CAST(amount AS DOUBLE)
    END AS price_value,
    CASE WHEN price_type <> 'NULL' THEN 'price' WHEN attribute IS NOT NULL THEN 'attribute' ELSE 'none' END AS origin,
    CASE
        WHEN json_type(offer) IS DISTINCT FROM 'OBJECT' THEN 'shape'
        WHEN offer_id IS NULL THEN 'id'
        WHEN url IS NULL THEN 'url'
        WHEN title IS NULL THEN 'title'
        WHEN price_type = 'ARRAY' OR json_type(currency) NOT IN ('VARCHAR', 'NULL') THEN 'price'
        WHEN json_type(offer, '$.params') <> 'ARRAY' OR len(list_filter(params,
            lambda param: json_type(coalesce(param -> '$.name', param -> '$.key')) IS DISTINCT FROM 'VARCHAR')) > 0 THEN 'params'
    END AS reject_reason
FROM resolved
