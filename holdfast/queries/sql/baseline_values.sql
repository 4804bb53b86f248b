-- The training rows in long form, the label included.
FROM (SELECT account_id, plan_tier_encoded AS tier, COLUMNS(* EXCLUDE (account_id))::DOUBLE FROM baseline_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, tier))))
