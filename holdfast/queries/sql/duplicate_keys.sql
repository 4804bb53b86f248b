SELECT usage_id, count(*) AS copies, count(*) - 1 AS surplus_rows,
       count(DISTINCT (subscription_id, usage_date, feature_name, usage_count, usage_duration_secs, error_count,
                       is_beta_feature)) AS variants
FROM feature_usage
GROUP BY usage_id
HAVING count(*) > 1
