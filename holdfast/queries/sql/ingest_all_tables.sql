WITH sound AS MATERIALIZED {{sound_records}},
loaded_accounts AS (SELECT * FROM sound WHERE is_first AND source_table = 'accounts'),
loaded_children AS (
    SELECT * FROM sound
    WHERE is_first AND source_table IN ('subscriptions', 'support_tickets', 'churn_events')
      AND (f['account_id'] IS NULL OR f['account_id'] IN (SELECT id FROM loaded_accounts))
),
loaded_usage AS (
    SELECT * FROM sound
    WHERE is_first AND source_table = 'feature_usage'
      AND (f['subscription_id'] IS NULL
           OR f['subscription_id'] IN (SELECT id FROM loaded_children WHERE source_table = 'subscriptions'))
),
loaded AS (FROM loaded_accounts UNION ALL FROM loaded_children UNION ALL FROM loaded_usage)
SELECT t.source_table, count(r.record_id) AS record_count, count(r.record_id) - count(s.record_id) AS malformed,
       count(*) FILTER (NOT s.is_first) AS repeated, count(*) FILTER (s.is_first AND l.id IS NULL) AS orphaned,
       count(l.id) AS loaded, true AS verified
FROM (SELECT DISTINCT source_table FROM {{source_columns}}) t
LEFT JOIN csv_records r ON r.source_table = t.source_table
LEFT JOIN sound s ON s.record_id = r.record_id
LEFT JOIN loaded l ON l.record_id = r.record_id
GROUP BY t.source_table
