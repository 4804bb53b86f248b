SELECT row_number() OVER (ORDER BY p_value, feature)::INTEGER AS drift_rank,
       feature, test_name, statistic, p_value, drift_detected
FROM {{drift_details}}
