SELECT * FROM probe_attempts
WHERE attempt BETWEEN 1 AND 3 AND http_status <> 429 AND http_status NOT BETWEEN 500 AND 599
QUALIFY row_number() OVER (PARTITION BY sweep_id, source_id ORDER BY attempt) = 1
