TRY_CAST(CAST($value AS VARCHAR) AS DECIMAL(12, 2))
