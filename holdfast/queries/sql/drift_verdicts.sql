-- The verdict on each group of two-sample tests.
SELECT grp, count(*) AS total_features_tested, count(*) FILTER (drift_detected) AS features_with_drift,
       round_even(features_with_drift / count(*) * 1e4, 0) / 1e4 AS drift_ratio,
       CASE WHEN features_with_drift / count(*) >= 0.3 THEN 'significant_drift'
            WHEN features_with_drift / count(*) >= 0.1 THEN 'moderate_drift' ELSE 'no_drift' END AS verdict,
       coalesce(list(feature ORDER BY feature_index) FILTER (drift_detected), []) AS drifted_features
FROM {{two_sample_tests}}
GROUP BY grp
