TRY_CAST(CAST($value AS VARCHAR) AS DECIMAL(18, 2))
