WITH children (child_table, child_id, missing_key) AS (
    SELECT 'subscriptions', subscription_id, account_id FROM subscriptions ANTI JOIN accounts USING (account_id)
    UNION SELECT 'support_tickets', ticket_id, account_id FROM support_tickets ANTI JOIN accounts USING (account_id)
    UNION SELECT 'churn_events', churn_event_id, account_id FROM churn_events ANTI JOIN accounts USING (account_id)
    UNION SELECT 'feature_usage', usage_id, subscription_id
          FROM feature_usage ANTI JOIN subscriptions USING (subscription_id)
)
SELECT * FROM children WHERE missing_key IS NOT NULL
