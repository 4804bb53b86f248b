SELECT risk_level, count(account_id) AS account_count,
       row_number() OVER (ORDER BY count(account_id) DESC, position)::INTEGER AS size_rank
FROM (VALUES ('low', 1), ('medium', 2), ('high', 3)) levels (risk_level, position)
LEFT JOIN {{stream_current_risk}} USING (risk_level)
GROUP BY risk_level, position
