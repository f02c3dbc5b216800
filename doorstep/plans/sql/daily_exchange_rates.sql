WITH calendar AS (
    SELECT currency_code, CAST(unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM exchange_rates), INTERVAL 1 DAY)) AS DATE) AS day
    FROM exchange_rates GROUP BY currency_code
)
SELECT calendar.currency_code, day, rate_to_uzs, CAST(day - rate_date AS INTEGER) AS age_days,
    rate_to_uzs / nullif(lag(rate_to_uzs) OVER (PARTITION BY calendar.currency_code ORDER BY day), 0) AS day_ratio
FROM calendar ASOF JOIN exchange_rates AS quotes ON calendar.currency_code = quotes.currency_code AND day >= rate_date
