SELECT feature_a, feature_b, round(r, 8) AS abs_correlation FROM {{pair_correlations}}
