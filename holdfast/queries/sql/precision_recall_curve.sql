WITH counts AS (
    SELECT DISTINCT run_id, score, count(*) FILTER (churn_flag) OVER from_top AS tp,
           count(*) FILTER (NOT churn_flag) OVER from_top AS fp,
           count(*) FILTER (churn_flag) OVER (PARTITION BY run_id) - tp AS fn
    FROM {{labelled_scores}}
    WINDOW from_top AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, score AS threshold, tp AS true_positives, fp AS false_positives, tp / (tp + fp) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score, 2 * tp / (2 * tp + fp + fn) AS f1_score
FROM counts
