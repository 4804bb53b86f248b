-- The incoming rows in long form, each once, nulls included.
FROM (SELECT DISTINCT row_id, received_at, plan_tier_encoded AS tier, COLUMNS(* EXCLUDE (row_id, received_at))::DOUBLE
      FROM incoming_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, received_at, tier))))
