SELECT DISTINCT source_id FROM {{decided_probes}} WHERE http_status = 404
