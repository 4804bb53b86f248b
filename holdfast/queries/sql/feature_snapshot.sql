SELECT * FROM {{build_feature_table}}
