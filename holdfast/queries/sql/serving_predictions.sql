-- The published predictions of the newest of `candidates` for `inputs`, both defined by the enclosing statement.
WITH models AS (FROM candidates ORDER BY model_version DESC LIMIT 1)
SELECT *, round_even(p * 1e4, 0) / 1e4 AS churn_probability, (p >= 0.5)::INTEGER AS churn_prediction,
       CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN p > 0.7 THEN 'high' WHEN p > 0.4 THEN 'medium' ELSE 'low' END AS bulk_risk_level
FROM {{model_probabilities}}
