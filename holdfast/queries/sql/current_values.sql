-- Today's feature table in long form.
FROM (SELECT account_id, COLUMNS(* EXCLUDE (account_id, churn_flag))::DOUBLE FROM {{build_feature_table}})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id))))
