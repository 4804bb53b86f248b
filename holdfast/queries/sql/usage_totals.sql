SELECT account_id, count(*) AS total_usage_events, avg(usage_count::DOUBLE) AS avg_usage_count,
       count(DISTINCT feature_name) AS unique_features_used, coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       avg(is_beta_feature::DOUBLE) AS beta_feature_ratio,
       round_even(coalesce(sum(usage_duration_secs), 0) / 60 * 100, 0) / 100 AS total_usage_minutes,
       round_even(total_errors / count(*) * 1e4, 0) / 1e4 AS error_rate,
       coalesce(round_even(total_usage_minutes / nullif(count(DISTINCT usage_date), 0) * 100, 0) / 100, 0)
           AS avg_daily_usage_mins
FROM {{account_usage}}
GROUP BY account_id
