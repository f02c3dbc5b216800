list_filter(
    list_distinct(regexp_extract_all(lower($value), '[0-9a-zа-яёўқғҳ]+')),
    lambda word: length(word) >= 3 AND word NOT IN (
        'uzbekistan', 'ozbekiston', 'tashkent', 'toshkent', 'samarkand', 'samarqand', 'bukhara', 'buxoro',
        'apartment', 'kvartira', 'квартира', 'дом', 'house', 'sale', 'rent', 'xonali', 'комнат', 'комната', 'room'))
