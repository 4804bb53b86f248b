WITH groups AS (SELECT 0 AS grp), samples AS (SELECT 0 AS grp, * FROM {{drift_samples}})
SELECT * EXCLUDE (grp) FROM {{drift_verdicts}}
