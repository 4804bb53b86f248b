-- The Mann-Whitney form of the AUC. The enclosing statement defines `scored`, with grp, churn_flag and score.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score) + (count(*) OVER (PARTITION BY grp, score) - 1) / 2
                  AS mid_rank
    FROM scored
)
SELECT grp, count(*) FILTER (churn_flag) AS positives, count(*) FILTER (NOT churn_flag) AS negatives,
       round_even((sum(mid_rank) FILTER (churn_flag) - positives * (positives + 1) / 2)
                  / nullif(positives * negatives, 0) * 1e4, 0) / 1e4 AS auc_roc
FROM ranked
GROUP BY grp
