regexp_extract_all($value, '[0-9]+(?:[\s\x0b\x85\pZ.,][0-9]+)*')
