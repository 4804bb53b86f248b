SELECT feature, var_samp(value) AS sample_variance, (round(sample_variance, 12) < 0.01) IS TRUE AS dropped
FROM {{feature_names}} LEFT JOIN {{baseline_values}} USING (feature)
GROUP BY feature
