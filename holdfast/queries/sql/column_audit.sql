WITH as_text AS (
    SELECT 'accounts' AS source_table, COLUMNS(*)::VARCHAR FROM accounts
    UNION ALL BY NAME SELECT 'subscriptions' AS source_table, COLUMNS(*)::VARCHAR FROM subscriptions
    UNION ALL BY NAME SELECT 'feature_usage' AS source_table, COLUMNS(*)::VARCHAR FROM feature_usage
    UNION ALL BY NAME SELECT 'support_tickets' AS source_table, COLUMNS(*)::VARCHAR FROM support_tickets
    UNION ALL BY NAME SELECT 'churn_events' AS source_table, COLUMNS(*)::VARCHAR FROM churn_events
),
cells AS (FROM as_text UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_table)))))
SELECT c.source_table AS table_name, c.column_name, count(v.column_name) AS row_count,
       count(v.column_name) - count(text) AS null_count,
       if(data_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), count(*) FILTER (try_cast(text AS DOUBLE) < 0), NULL)
           AS negative_count,
       if(text_limit IS NULL, NULL, count(*) FILTER (length(text) > text_limit)) AS too_long_count
FROM {{source_columns}} c LEFT JOIN cells v ON v.source_table = c.source_table AND v.column_name = c.column_name
GROUP BY c.source_table, c.column_name, data_type, text_limit
