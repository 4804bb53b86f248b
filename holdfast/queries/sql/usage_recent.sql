SELECT account_id, count(*) AS recent_usage_events, count(DISTINCT feature_name) AS recent_features_used,
       round_even(coalesce(sum(usage_duration_secs), 0) / 60 * 100, 0) / 100 AS recent_usage_minutes,
       round_even(coalesce(sum(error_count), 0) / count(*) * 1e4, 0) / 1e4 AS recent_error_rate,
       round_even(recent_usage_minutes / count(DISTINCT usage_date) * 100, 0) / 100 AS recent_avg_daily_mins
FROM {{account_usage}}
WHERE usage_period = 'recent'
GROUP BY account_id
