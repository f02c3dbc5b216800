source = 'board' AND status = 'active' AND location IS NULL AND geocode_status IS DISTINCT FROM 'not_found'
