WITH groups AS (SELECT 0 AS grp),
samples AS (
    SELECT 0 AS grp, feature, round(value, 8) AS value, false AS is_new FROM {{baseline_values}}
    UNION ALL
    SELECT 0, feature, round(value, 8), true FROM {{current_values}}
)
SELECT feature, test_name, baseline_count, new_count, statistic, p_value, drift_detected FROM {{two_sample_tests}}
