-- The usage rows that count, each with its account and period.
SELECT u.*, s.account_id,
       CASE WHEN usage_date >= DATE '2024-10-02' THEN 'recent' WHEN usage_date >= DATE '2024-07-04' THEN 'older'
            WHEN usage_date IS NOT NULL THEN 'earlier' END AS usage_period
FROM {{dedup_usage}} u JOIN subscriptions s USING (subscription_id)
WHERE s.account_id IS NOT NULL
