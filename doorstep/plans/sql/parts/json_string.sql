CASE WHEN json_type($value) = 'VARCHAR' THEN $value ->> '$' END
