-- The unrounded absolute correlation of every two columns, with the label last; null if one is constant.
WITH names AS (SELECT feature, feature_index FROM {{feature_names}} UNION ALL SELECT 'churn_flag', 68),
cells AS MATERIALIZED {{baseline_values}},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, abs(corr(a.value, b.value)) AS r
    FROM cells a JOIN cells b USING (account_id)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, r
FROM names a
JOIN names b ON a.feature_index < b.feature_index
LEFT JOIN measured m ON m.feature_a = a.feature AND m.feature_b = b.feature
