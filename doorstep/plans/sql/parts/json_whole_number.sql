CASE
    WHEN json_type($value) = 'VARCHAR' AND regexp_full_match($value ->> '$', '[0-9]+')
        OR json_type($value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST($value ->> '$' AS BIGINT)
    WHEN json_type($value) = 'DOUBLE' AND TRY_CAST($value AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST($value AS DOUBLE) AS BIGINT)
END
