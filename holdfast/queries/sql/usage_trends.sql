WITH periods AS (
    SELECT account_id, usage_period, coalesce(sum(usage_duration_secs), 0) / 60 AS mins,
           count(DISTINCT feature_name) AS features
    FROM {{account_usage}}
    GROUP BY ALL
)
SELECT account_id,
       greatest(0, least(5, coalesce(round_even(r.mins * 100, 0) / 100 / nullif(o.mins, 0), 1))) AS usage_trend_ratio,
       least(5, coalesce(r.features / nullif(o.features, 0), 1)) AS feature_diversity_trend
FROM (SELECT DISTINCT account_id FROM periods)
LEFT JOIN (FROM periods WHERE usage_period = 'recent') r USING (account_id)
LEFT JOIN (FROM periods WHERE usage_period = 'older') o USING (account_id)
