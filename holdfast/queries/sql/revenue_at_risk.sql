SELECT row_number() OVER (ORDER BY revenue_risk_score DESC, account_id)::INTEGER AS risk_rank,
       account_id, account_name, avg_mrr, usage_trend_ratio, revenue_risk_score
FROM {{build_feature_table}} JOIN accounts USING (account_id)
QUALIFY risk_rank <= 20
