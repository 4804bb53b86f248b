WITH candidates AS (FROM model_registry),
inputs AS MATERIALIZED {{incoming_inputs}}
SELECT DISTINCT row_id, received_at, model_version, churn_probability, churn_prediction, risk_level
FROM incoming_features JOIN {{serving_predictions}} ON id = row_id
