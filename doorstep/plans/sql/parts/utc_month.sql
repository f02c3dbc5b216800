CAST(date_trunc('month', $value AT TIME ZONE 'UTC') AS DATE)
