CAST($value AT TIME ZONE 'UTC' AS DATE)
