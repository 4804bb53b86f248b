SELECT account_id, churn_flag, count(*) OVER () / (2 * count(*) OVER own_class) AS balanced_weight,
       if(churn_flag = 1, sum(1 - churn_flag) OVER () / count(*) OVER own_class, 1) AS boosting_weight
FROM baseline_features
WINDOW own_class AS (PARTITION BY churn_flag)
