-- One row per request, with its probabilities in the order sent.
SELECT request_id, received_at, endpoint, rejection IS NULL AS accepted, count(customer_index) AS total,
       count(*) FILTER (risk_level = 'high') AS high,
       coalesce(list(churn_probability ORDER BY customer_index) FILTER (customer_index IS NOT NULL), []) AS scores
FROM {{request_customers}} LEFT JOIN {{score_request_payloads}} USING (request_id)
GROUP BY request_id, received_at, endpoint, rejection
