WITH scores AS (SELECT account_id, score FROM {{stream_current_risk}})
SELECT m.* EXCLUDE (score), account_name, score FROM {{relaxed_matches}} m JOIN accounts USING (account_id)
