SELECT account_id, total_usage_events, total_usage_minutes, unique_features_used,
       coalesce(recent_usage_events, 0) AS recent_usage_events,
       coalesce(recent_usage_minutes, 0) AS recent_usage_minutes, days_since_last_usage
FROM {{usage_features}}
