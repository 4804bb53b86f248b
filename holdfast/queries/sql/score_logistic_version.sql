WITH candidates AS (FROM model_registry WHERE model_type = 'logistic_regression'),
inputs AS MATERIALIZED {{incoming_inputs}}
SELECT id AS row_id, model_version, churn_probability, churn_prediction, risk_level FROM {{serving_predictions}}
