SELECT count(*) AS total_customers, count(*) FILTER (risk_level = 'high') AS high_risk,
       count(*) FILTER (risk_level = 'medium') AS medium_risk, avg(churn_flag::DOUBLE) AS actual_churn_rate
FROM accounts JOIN {{score_accounts}} USING (account_id)
