regexp_replace(upper({{trimmed $value}}), '^Y\.E\.$', 'USD')
