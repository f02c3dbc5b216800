trim(regexp_replace(lower($value), '[\s\x0b\x85\pZ]+', ' ', 'g'), ' ')
