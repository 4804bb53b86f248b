WITH wanted AS (
    SELECT account_id, unnest((SELECT list(i) FROM {{serving_inputs}} i), recursive := true) FROM baseline_features
)
SELECT account_id, model_version, list(coalesce(value, 0) ORDER BY input_index) AS model_inputs
FROM wanted LEFT JOIN (FROM {{baseline_values}} WHERE feature <> 'churn_flag') USING (account_id, feature)
GROUP BY ALL
