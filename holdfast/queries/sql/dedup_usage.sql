SELECT * FROM feature_usage WHERE load_seq IN (SELECT min(load_seq) FROM feature_usage GROUP BY usage_id)
