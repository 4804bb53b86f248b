WITH scored AS (SELECT run_id AS grp, churn_flag, score FROM {{labelled_scores}})
SELECT grp AS run_id, positives, negatives, auc_roc FROM {{rank_sum_auc}}
