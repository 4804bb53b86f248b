WITH pairs AS (
    SELECT c.run_id AS challenger_run_id, arg_max(r.run_id, (r.start_time, r.run_id)) AS champion_run_id
    FROM model_runs c JOIN model_runs r ON r.registered AND r.start_time < c.start_time
    WHERE starts_with(c.run_name, 'retrain')
    GROUP BY ALL
),
kept AS {{labelled_scores}},
scored AS (
    SELECT [challenger_run_id, unnest([challenger_run_id, champion_run_id])] AS grp, a.churn_flag,
           unnest([a.score, b.score]) AS score
    FROM pairs
    JOIN kept a ON a.run_id = challenger_run_id
    JOIN kept b ON b.run_id = champion_run_id AND b.account_id = a.account_id
),
areas AS {{rank_sum_auc}}
SELECT challenger_run_id, champion_run_id, a.positives + a.negatives AS shared_accounts,
       b.auc_roc AS champion_auc, a.auc_roc AS challenger_auc,
       round_even((a.auc_roc - b.auc_roc) * 1e4, 0) / 1e4 AS improvement, (a.auc_roc > b.auc_roc) IS TRUE AS promote
FROM pairs
JOIN areas a ON a.grp = [challenger_run_id, challenger_run_id]
JOIN areas b ON b.grp = [challenger_run_id, champion_run_id]
