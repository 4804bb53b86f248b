-- Every feature's test of the incoming rows against the baseline.
WITH groups AS (SELECT 0 AS grp), samples AS (SELECT 0 AS grp, * FROM {{drift_samples}})
SELECT * FROM {{two_sample_tests}}
