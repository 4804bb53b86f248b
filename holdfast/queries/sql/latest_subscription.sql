WITH latest AS (
    SELECT account_id, max(start_date) AS started,
           last(plan_tier ORDER BY start_date NULLS LAST, subscription_id) FILTER (plan_tier IS NOT NULL) AS tier,
           last(billing_frequency ORDER BY start_date NULLS LAST, subscription_id)
               FILTER (billing_frequency IS NOT NULL) AS billing
    FROM subscriptions
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, (DATE '2024-12-31' - started)::INTEGER AS days_since_last_sub,
       list_position(['Basic', 'Pro', 'Enterprise'], tier) - 1 AS latest_plan_tier,
       if(billing = 'monthly', 1, 0) AS is_monthly_billing
FROM latest
