CASE WHEN regexp_matches($value, '(^|[^\pL\pN_])(ming|тыс)($|[^\pL\pN_])') THEN 1000 ELSE 1 END
