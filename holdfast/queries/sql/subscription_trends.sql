WITH periods AS (
    SELECT account_id, max(if(recent AND upgrade_flag, 1, 0)) AS recent_has_upgrade,
           max(if(recent AND downgrade_flag, 1, 0)) AS recent_has_downgrade,
           avg(mrr_amount) FILTER (recent) / nullif(avg(mrr_amount) FILTER (NOT recent), 0) AS mrr_change_ratio,
           count(*) FILTER (recent) / count(*) AS sub_velocity
    FROM (SELECT *, start_date >= DATE '2024-10-02' AS recent FROM subscriptions WHERE account_id IS NOT NULL)
    GROUP BY account_id
)
SELECT * REPLACE (greatest(0, least(5, coalesce(mrr_change_ratio, 1))) AS mrr_change_ratio) FROM periods
