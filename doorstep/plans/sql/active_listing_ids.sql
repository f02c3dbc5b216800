SELECT source_id FROM listings WHERE source = 'board' AND status = 'active'
