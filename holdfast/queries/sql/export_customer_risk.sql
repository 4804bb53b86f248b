SELECT account_id, account_name, industry, plan_tier, churn_probability, risk_level, a.churn_flag,
       tenure_days, avg_mrr, ticket_count, total_usage_minutes
FROM accounts a JOIN {{score_accounts}} USING (account_id) JOIN {{build_feature_table}} USING (account_id)
WHERE industry IS NOT NULL AND plan_tier IS NOT NULL
