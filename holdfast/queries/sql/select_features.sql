WITH varying AS (SELECT feature FROM {{variance_filter}} WHERE round(sample_variance, 12) >= 0.01),
pairs AS (SELECT feature_a, feature_b, coalesce(round(r, 12), 0) AS r FROM {{pair_correlations}}),
signal AS (SELECT feature_a AS feature, r FROM pairs WHERE feature_b = 'churn_flag' AND feature_a IN (FROM varying)),
losers AS (
    SELECT if(b.r < a.r, feature_b, feature_a)
    FROM pairs JOIN signal a ON a.feature = feature_a JOIN signal b ON b.feature = feature_b
    WHERE pairs.r > 0.9
)
SELECT feature, feature_index,
       CASE WHEN feature NOT IN (FROM varying) THEN 'low_variance' WHEN feature IN (FROM losers) THEN 'correlated'
            ELSE 'kept' END AS status
FROM {{feature_names}}
