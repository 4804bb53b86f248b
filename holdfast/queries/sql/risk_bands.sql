SELECT DISTINCT score_id, account_id, score, (score >= 0.5)::INTEGER AS churn_prediction,
       CASE WHEN score < 0.4 THEN 'low' WHEN score < 0.7 THEN 'medium' WHEN score >= 0.7 THEN 'high' END AS risk_level,
       CASE WHEN score <= 0.4 THEN 'low' WHEN score <= 0.7 THEN 'medium' WHEN score > 0.7 THEN 'high' END
           AS bulk_risk_level
FROM score_log
