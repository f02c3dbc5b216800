list_transform([regexp_replace($value, '[^0-9.,]', '', 'g')], lambda bare: TRY_CAST(CASE
    WHEN regexp_full_match(bare, '[0-9]+[.,][0-9]{3}') THEN translate(bare, '.,', '')
    WHEN regexp_matches(bare, ',[0-9]+$') THEN replace(replace(bare, '.', ''), ',', '.')
    ELSE replace(bare, ',', '')
END AS DOUBLE))[1]
