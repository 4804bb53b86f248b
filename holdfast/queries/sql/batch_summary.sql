SELECT request_id, accepted, if(accepted, total, NULL) AS total_customers, if(accepted, high, NULL) AS high_risk_count,
       if(accepted, scores, NULL) AS churn_probabilities
FROM {{request_answers}}
WHERE endpoint = '/predict/batch'
