CASE
    WHEN regexp_matches(lower($value), 'tashkent|toshkent|ташкент') THEN 'Tashkent'
    WHEN regexp_matches(lower($value), 'samarkand|samarqand|самарканд') THEN 'Samarkand'
    WHEN regexp_matches(lower($value), 'bukhara|buxoro|бухара') THEN 'Bukhara'
    WHEN regexp_matches(lower($value), 'andijan|andijon|андижан') THEN 'Andijan'
    WHEN regexp_matches(lower($value), 'namangan') THEN 'Namangan'
    WHEN regexp_matches(lower($value), 'fergana|fargona|farg''ona|фаргана') THEN 'Fergana'
    WHEN regexp_matches(lower($value), 'qarshi|karshi|қарши') THEN 'Qarshi'
    WHEN regexp_matches(lower($value), 'jizzakh|jizzax') THEN 'Jizzakh'
    WHEN regexp_matches(lower($value), 'gulistan|guliston') THEN 'Gulistan'
    WHEN regexp_matches(lower($value), 'термез|termez') THEN 'Termez'
    WHEN regexp_matches(lower($value), 'nukus') THEN 'Nukus'
    WHEN regexp_matches(lower($value), 'ургенч|urgench|urganch') THEN 'Urgench'
    WHEN regexp_matches(lower($value), 'navoi|navoiy') THEN 'Navoi'
    WHEN regexp_matches(lower($value), 'xiva|khiva') THEN 'Khiva'
END
