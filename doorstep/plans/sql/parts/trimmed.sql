regexp_replace($value, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')
