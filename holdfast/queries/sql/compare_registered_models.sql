WITH models AS (FROM model_registry),
inputs AS MATERIALIZED (SELECT account_id AS id, feature, value FROM {{baseline_values}} WHERE feature <> 'churn_flag'),
scored AS MATERIALIZED (
    SELECT model_version AS grp, churn_flag = 1 AS churn_flag, round_even(p * 1e4, 0) AS score, p >= 0.5 AS predicted
    FROM {{model_probabilities}} JOIN baseline_features ON id = account_id
),
counts AS (
    SELECT model_version, model_type, count(grp) AS account_count, count(*) FILTER (predicted AND churn_flag) AS tp,
           count(*) FILTER (predicted AND NOT churn_flag) AS fp, count(*) FILTER (NOT predicted AND churn_flag) AS fn
    FROM models LEFT JOIN scored ON grp = model_version
    GROUP BY ALL
)
SELECT model_version, model_type, account_count, auc_roc,
       round_even(tp / greatest(tp + fp, 1) * 1e4, 0) / 1e4 AS precision_score,
       round_even(tp / greatest(tp + fn, 1) * 1e4, 0) / 1e4 AS recall_score,
       round_even(2 * tp / greatest(2 * tp + fp + fn, 1) * 1e4, 0) / 1e4 AS f1_score
FROM counts LEFT JOIN {{rank_sum_auc}} ON grp = model_version
