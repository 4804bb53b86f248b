-- Each request once, with its customers as JSON objects or the reason it is rejected.
WITH bodies AS (SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM score_requests),
shaped AS (
    SELECT *, CASE WHEN endpoint = '/predict' THEN [body]
                   WHEN json_type(body, '$.customers') = 'ARRAY' THEN json_extract(body, '$.customers[*]') END
                  AS customers
    FROM bodies
),
fields AS (
    SELECT request_id, position, customer, unnest(json_keys(customer)) AS feature
    FROM (SELECT request_id, unnest(customers) AS customer, unnest(range(len(customers))) AS position FROM shaped)
),
faults AS (
    SELECT request_id, first(feature ORDER BY position, feature) AS feature
    FROM fields SEMI JOIN {{feature_names}} USING (feature)
    WHERE json_type(customer, feature) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND NOT regexp_full_match(json_extract(customer, feature)::VARCHAR, '"-?[0-9]+(\.[0-9]+)?"')
    GROUP BY request_id
)
SELECT request_id, received_at, endpoint, customers,
       CASE WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'unknown endpoint'
            WHEN payload IS NULL THEN 'no payload'
            WHEN body IS NULL THEN 'not valid JSON'
            WHEN len([c FOR c IN customers IF json_type(c) IS DISTINCT FROM 'OBJECT']) IS DISTINCT FROM 0
                THEN 'wrong shape for the endpoint'
            ELSE feature || ' is not a number' END AS rejection
FROM shaped LEFT JOIN faults USING (request_id)
