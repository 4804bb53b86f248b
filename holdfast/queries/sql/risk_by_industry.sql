SELECT industry, risk_level, count(account_id) AS account_count
FROM (SELECT DISTINCT industry, unnest(['low', 'medium', 'high']) AS risk_level
      FROM accounts WHERE industry IS NOT NULL)
LEFT JOIN {{stream_current_risk}} USING (industry, risk_level)
GROUP BY ALL
