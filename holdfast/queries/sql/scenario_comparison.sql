WITH scores AS MATERIALIZED (SELECT account_id, churn_probability AS score, risk_level FROM {{account_predictions}})
SELECT m.* EXCLUDE (score), account_name, plan_tier, industry, m.score AS churn_probability, risk_level,
       tenure_days, avg_mrr, ticket_count, total_usage_minutes, avg_satisfaction, escalation_rate, a.churn_flag
FROM {{relaxed_matches}} m
JOIN scores USING (account_id)
JOIN accounts a USING (account_id)
JOIN {{build_feature_table}} USING (account_id)
