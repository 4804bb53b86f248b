WITH counts AS (
    SELECT run_id, count(*) FILTER (score >= 0.5 AND churn_flag) AS tp,
           count(*) FILTER (score >= 0.5 AND NOT churn_flag) AS fp,
           count(*) FILTER (score < 0.5 AND churn_flag) AS fn, count(*) FILTER (score < 0.5 AND NOT churn_flag) AS tn
    FROM {{labelled_scores}}
    GROUP BY run_id
)
SELECT run_id, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       round_even(tp / greatest(tp + fp, 1) * 1e4, 0) / 1e4 AS precision_score,
       round_even(tp / greatest(tp + fn, 1) * 1e4, 0) / 1e4 AS recall_score,
       round_even(2 * tp / greatest(2 * tp + fp + fn, 1) * 1e4, 0) / 1e4 AS f1_score,
       round_even((tp + tn) / (tp + fp + fn + tn) * 1e4, 0) / 1e4 AS accuracy
FROM counts
