SELECT account_id, total_usage_minutes, ticket_count,
       CASE WHEN total_usage_minutes < 0 THEN NULL WHEN total_usage_minutes < 1922 THEN 'low'
            WHEN total_usage_minutes < 3118 THEN 'medium' WHEN total_usage_minutes < 999999 THEN 'high' END
           AS usage_band,
       CASE WHEN ticket_count <= 3 THEN 'low' WHEN ticket_count <= 5 THEN 'medium'
            WHEN ticket_count <= 999 THEN 'high' END AS ticket_band
FROM {{build_feature_table}}
