WITH scales AS (
    SELECT feature, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM {{baseline_values}}
    GROUP BY feature
)
SELECT row_id, feature, round((value - center) / spread, 8) AS z_score
FROM {{incoming_values}} LEFT JOIN scales USING (feature)
