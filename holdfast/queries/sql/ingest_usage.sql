SELECT * EXCLUDE (record_id) FROM {{stream_usage_ingest}}
