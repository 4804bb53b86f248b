SELECT account_id, model_version, churn_probability, churn_prediction, bulk_risk_level AS risk_level
FROM {{account_predictions}}
