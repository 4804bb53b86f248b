SELECT usage_id, subscription_id, account_id, usage_date, usage_duration_secs, usage_period FROM {{account_usage}}
