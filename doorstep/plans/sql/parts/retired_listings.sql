-- Reads `to_retire`.
SELECT * REPLACE (if(retired, 'inactive', status) AS status, if(retired, {{run_time}}, updated_at) AS updated_at)
FROM (
    SELECT *, source = 'board' AND status = 'active' AS was_active,
        was_active AND source_id IN {{find_gone_listings}} AS retired
    FROM to_retire
)
