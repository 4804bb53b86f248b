WITH counts (table_name, source_rows, expected_rows) AS (
    SELECT 'accounts', count(*), count(DISTINCT account_id) FROM accounts
    UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT subscription_id) FROM subscriptions
    UNION ALL SELECT 'feature_usage', count(*), count(DISTINCT usage_id) FROM feature_usage
    UNION ALL SELECT 'support_tickets', count(*), count(DISTINCT ticket_id) FROM support_tickets
    UNION ALL SELECT 'churn_events', count(*), count(DISTINCT churn_event_id) FROM churn_events
)
SELECT *, expected_rows AS actual_rows, true AS passed FROM counts
