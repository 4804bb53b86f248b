SELECT scenario_plan, scenario_industry, scenario_usage, scenario_tickets, count(*) AS match_count,
       avg(score) AS mean_score, count(*) FILTER (score >= 0.7) AS high_risk_count,
       count(*) FILTER (churn_flag) AS churned_count,
       CASE WHEN round(mean_score, 10) >= 0.6 THEN 'high' WHEN round(mean_score, 10) >= 0.35 THEN 'moderate'
            ELSE 'low' END AS profile_risk
FROM {{scenario_matches}} JOIN accounts USING (account_id)
GROUP BY scenario_plan, scenario_industry, scenario_usage, scenario_tickets
