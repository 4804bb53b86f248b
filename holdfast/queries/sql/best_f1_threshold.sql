SELECT run_id, threshold, f1_score, precision_score, recall_score
FROM {{precision_recall_curve}}
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, threshold) = 1
