SELECT feature, category_count, baseline_count, new_count, statistic, p_value, drift_detected
FROM {{drift_details}}
WHERE test_name = 'chi_squared'
