-- The baseline and the incoming rows together, in long form.
SELECT tier, feature, value, false AS is_new FROM {{baseline_values}}
UNION ALL
SELECT tier, feature, value, true FROM {{incoming_values}}
