WITH found AS (
    SELECT run_id, run_name, auc_roc, coalesce(COLUMNS('.*_score'), 0)
    FROM (FROM model_runs ORDER BY start_time DESC, run_id DESC LIMIT 20)
    WHERE auc_roc > 0 AND NOT regexp_matches(coalesce(run_name, ''), '^(retrain|no_drift)')
    ORDER BY start_time DESC, run_id DESC
    LIMIT 1
)
FROM found UNION ALL SELECT NULL, 'none', 0, 0, 0, 0 WHERE NOT EXISTS (FROM found)
