WITH offers AS (SELECT DISTINCT * FROM raw_offers)
SELECT * FROM {{cleaned_offers}}
