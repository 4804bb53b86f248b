SELECT row_number() OVER (ORDER BY score DESC, account_id) AS risk_rank,
       account_id, account_name, industry, plan_tier, score, risk_level
FROM accounts JOIN {{stream_current_risk}} USING (account_id, industry, plan_tier)
WHERE risk_level IN ('high', 'medium') AND plan_tier IN ('Basic', 'Pro', 'Enterprise')
  AND industry IN ('Cybersecurity', 'DevTools', 'EdTech', 'FinTech', 'HealthTech')
