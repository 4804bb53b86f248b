SELECT account_id, coalesce(account_name || ' ', '') || '(' || account_id || ')' AS customer_label,
       plan_tier, industry, country, a.seats, tenure_days, avg_mrr, ticket_count, total_usage_minutes,
       churn_probability, churn_prediction, risk_level, a.churn_flag
FROM accounts a JOIN {{account_predictions}} USING (account_id) JOIN {{build_feature_table}} USING (account_id)
