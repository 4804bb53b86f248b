SELECT account_id, industry, plan_tier, score_id, run_id, scored_at, score,
       CASE WHEN score > 0.7 THEN 'high' WHEN score > 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM accounts JOIN score_log USING (account_id)
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC, score_id DESC) = 1
