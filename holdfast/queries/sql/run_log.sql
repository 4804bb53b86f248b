SELECT run_id, run_name, start_time, auc_roc, registered,
       CASE WHEN run_name = 'retrain_challenger' THEN 'promoted' WHEN run_name = 'retrain_rejected' THEN 'rejected'
            WHEN run_name = 'no_drift_skipped' THEN 'skipped' WHEN starts_with(run_name, 'v3_') THEN 'trained'
            ELSE 'other' END AS outcome,
       last_value(if(registered, run_id, NULL) IGNORE NULLS) OVER (ORDER BY start_time, run_id) AS serving_run_id
FROM model_runs
