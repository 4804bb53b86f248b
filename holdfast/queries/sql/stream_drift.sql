WITH groups AS (
    SELECT date_trunc('month', received_at)::DATE AS grp, count(DISTINCT row_id) AS new_rows
    FROM incoming_features
    GROUP BY ALL
),
samples AS (
    SELECT unnest((SELECT list(grp) FROM groups)) AS grp, feature, value, false AS is_new FROM {{baseline_values}}
    UNION ALL
    SELECT date_trunc('month', received_at)::DATE, feature, value, true FROM {{incoming_values}}
)
SELECT grp AS month_start, * EXCLUDE (grp, drifted_features) FROM groups JOIN {{drift_verdicts}} USING (grp)
