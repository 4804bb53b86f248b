SELECT i.*, feature NOT IN (SELECT feature FROM {{feature_names}}) AS retired, omitted_share
FROM {{serving_inputs}} i
LEFT JOIN (SELECT feature, avg((value IS NULL)::DOUBLE) AS omitted_share FROM {{incoming_values}} GROUP BY feature)
    USING (feature)
