WITH candidates AS (FROM model_registry),
accepted AS (
    SELECT request_id, unnest(range(len(customers)))::INTEGER AS customer_index, unnest(customers) AS customer
    FROM {{request_customers}}
    WHERE rejection IS NULL
),
inputs AS MATERIALIZED (
    SELECT struct_pack(request_id, customer_index) AS id, feature,
           coalesce((customer ->> feature)::DOUBLE,
                    (feature IN ('mrr_change_ratio', 'usage_trend_ratio', 'feature_diversity_trend',
                                 'ticket_trend_ratio'))::DOUBLE) AS value
    FROM (SELECT *, unnest((SELECT list(feature) FROM {{feature_names}})) AS feature FROM accepted)
)
SELECT id.request_id, id.customer_index, churn_probability, churn_prediction, risk_level FROM {{serving_predictions}}
