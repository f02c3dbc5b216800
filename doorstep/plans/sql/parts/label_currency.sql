CASE
    WHEN regexp_matches($value, '\$|у\.?е|(^|[^\pL\pN_])(ye|usd)($|[^\pL\pN_])') THEN 'USD'
    WHEN regexp_matches($value, 'sum|so[''’`]?m|сум|(^|[^\pL\pN_])uzs($|[^\pL\pN_])') THEN 'UZS'
END
