-- Every account's prediction under the serving model.
WITH candidates AS (FROM model_registry),
inputs AS MATERIALIZED (SELECT account_id AS id, feature, value FROM {{current_values}})
SELECT id AS account_id, * EXCLUDE (id) FROM {{serving_predictions}}
