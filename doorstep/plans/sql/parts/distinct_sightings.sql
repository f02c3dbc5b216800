SELECT DISTINCT * FROM load_batches WHERE source_id IS NOT NULL
