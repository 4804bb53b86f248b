WITH cells AS (
    SELECT 'baseline_features' AS table_name, feature, value, true AS is_row FROM {{baseline_values}}
    UNION ALL SELECT 'incoming_features', feature, value, true FROM {{incoming_values}}
    UNION ALL SELECT unnest(['baseline_features', 'incoming_features']), feature, NULL, NULL FROM {{feature_names}}
    UNION ALL SELECT 'baseline_features', 'churn_flag', NULL, NULL
)
SELECT table_name, feature AS column_name, count(is_row) AS row_count, count(is_row) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       ((feature IN ('tenure_days', 'avg_mrr', 'ticket_count', 'total_usage_minutes', 'avg_satisfaction')
         AND null_count > 0)
        OR (feature = 'total_usage_minutes' AND min_value < 0)
        OR (feature = 'churn_flag' AND (bool_or(value NOT IN (0, 1)) OR mean_value NOT BETWEEN 0.18 AND 0.26))
       ) IS NOT TRUE AS passed
FROM cells
GROUP BY table_name, feature
