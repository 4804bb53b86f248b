-- The probability p of each id under each model. The enclosing statement defines `models`, rows of the
-- registry, and `inputs`, with the columns id, feature and value.
WITH RECURSIVE
nodes AS MATERIALIZED (SELECT model_version, unnest(nodes, recursive := true) FROM models),
terms AS (SELECT model_version, intercept, unnest(terms, recursive := true) FROM models),
cases AS (SELECT id, unnest((SELECT list(model_version) FROM models)) AS model_version
          FROM (SELECT DISTINCT id FROM inputs)),
walk AS (
    SELECT id, model_version, tree, node FROM cases JOIN nodes USING (model_version) WHERE node = 1
    UNION ALL
    SELECT id, model_version, tree, 2 * node + (coalesce(value, 0) > threshold)::INTEGER
    FROM walk JOIN nodes USING (model_version, tree, node) LEFT JOIN inputs USING (id, feature)
    WHERE feature IS NOT NULL
)
SELECT id, model_version, avg(probability) AS p
FROM walk JOIN nodes USING (model_version, tree, node)
GROUP BY ALL
UNION ALL
SELECT id, model_version, 1 / (1 + exp(-(max(intercept) + sum(weight * (coalesce(value, 0) - center) / spread))))
FROM cases JOIN terms USING (model_version) LEFT JOIN inputs USING (id, feature)
GROUP BY ALL
