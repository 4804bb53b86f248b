SELECT account_id, feature, value AS feature_value,
       row_number() OVER (PARTITION BY account_id ORDER BY value DESC, feature)::INTEGER AS value_rank
FROM {{baseline_values}}
WHERE value <> 0 AND feature <> 'churn_flag'
