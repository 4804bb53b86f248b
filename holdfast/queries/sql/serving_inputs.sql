-- The serving model's inputs in order.
SELECT model_version, model_type, unnest(range(len(features)))::INTEGER AS input_index, unnest(features) AS feature
FROM (FROM model_registry ORDER BY model_version DESC LIMIT 1)
