WITH joined AS (
    FROM {{account_features}}
    LEFT JOIN {{subscription_features}} USING (account_id)
    LEFT JOIN {{usage_features}} USING (account_id)
    LEFT JOIN {{support_features}} USING (account_id)
),
filled AS (SELECT account_id, coalesce(COLUMNS(* EXCLUDE (account_id)), 0) FROM joined),
normed AS (
    SELECT *, coalesce(total_usage_minutes / nullif(max(total_usage_minutes) OVER () + 1, 0), 0) AS usage_norm,
           ticket_count / (max(ticket_count) OVER () + 1) AS ticket_norm,
           coalesce(avg_mrr / nullif(max(avg_mrr) OVER () + 1, 0), 0) AS revenue_norm
    FROM filled
)
SELECT * EXCLUDE (usage_norm, ticket_norm, revenue_norm),
       round_even((1 - usage_norm) * ticket_norm * 1e4, 0) / 1e4 AS frustration_score,
       round_even(revenue_norm * (1 - least(usage_trend_ratio, 1)) * 1e4, 0) / 1e4 AS revenue_risk_score,
       round_even(ticket_count / if(tenure_days = 0, 1, tenure_days) * 1e6, 0) / 1e6 AS tickets_per_tenure_day,
       round_even(total_usage_minutes / if(seats = 0, 1, seats) * 100, 0) / 100 AS usage_per_seat
FROM normed
