SELECT f['usage_id'] AS usage_id,
       f['subscription_id'] AS subscription_id,
       f['usage_date']::DATE AS usage_date,
       f['feature_name'] AS feature_name,
       f['usage_count']::INTEGER AS usage_count,
       f['usage_duration_secs']::INTEGER AS usage_duration_secs,
       f['error_count']::INTEGER AS error_count,
       f['is_beta_feature']::BOOLEAN AS is_beta_feature,
       record_id
FROM {{sound_records}}
WHERE source_table = 'feature_usage' AND is_first
