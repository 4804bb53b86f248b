-- The incoming rows with their defaults, in long form.
FROM (SELECT row_id AS id, COLUMNS(* EXCLUDE (row_id, received_at))::DOUBLE FROM {{scoring_defaults}})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
