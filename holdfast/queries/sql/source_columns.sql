-- The columns of the five source tables, with their types and rules.
SELECT table_name AS source_table, column_name, data_type, ordinal_position = 1 AS is_key,
       column_name IN ('end_date', 'closed_at', 'satisfaction_score') AS lenient,
       CASE WHEN column_name = 'country' THEN 10
            WHEN ends_with(column_name, '_id') OR column_name IN ('plan_tier', 'billing_frequency', 'priority') THEN 20
            WHEN column_name IN ('industry', 'referral_source', 'feature_name', 'reason_code') THEN 50
            WHEN column_name = 'account_name' THEN 100 END AS text_limit
FROM information_schema.columns
WHERE table_name IN ('accounts', 'subscriptions', 'feature_usage', 'support_tickets', 'churn_events')
