-- Each run's newest score of each account whose outcome is known.
SELECT run_id, account_id, churn_flag, arg_max(score, (scored_at, score_id)) AS score
FROM score_log JOIN accounts USING (account_id)
WHERE score IS NOT NULL AND churn_flag IS NOT NULL
GROUP BY ALL
