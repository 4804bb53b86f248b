WITH samples AS (SELECT tier AS grp, * FROM {{drift_samples}} WHERE tier IS NOT NULL),
groups AS (
    SELECT grp, count(*) FILTER (NOT is_new) AS baseline_rows, count(*) FILTER (is_new) AS new_rows
    FROM samples
    WHERE feature = 'plan_tier_encoded'
    GROUP BY grp
)
SELECT grp AS plan_tier_encoded, * EXCLUDE (grp, drifted_features) FROM groups JOIN {{drift_verdicts}} USING (grp)
