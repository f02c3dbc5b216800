WITH lifetimes AS (
    SELECT *, epoch_us(if(status = 'active', max(updated_at) OVER (), updated_at)) - epoch_us(created_at) AS micros FROM listings
), steps AS (
    SELECT property_type, deal_type, days,
        CAST(sum(count(*)) OVER (PARTITION BY property_type, deal_type ORDER BY days DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (status <> 'active') AS ended, count(*) FILTER (status = 'active') AS censored
    FROM (SELECT *, CAST(greatest(micros, 0) // 86400000000 AS INTEGER) AS days FROM lifetimes)
    GROUP BY property_type, deal_type, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY property_type, deal_type ORDER BY days) AS survival FROM steps
