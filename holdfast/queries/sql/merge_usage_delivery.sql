WITH marked AS (
    SELECT *, 10 * load_seq::HUGEINT > (SELECT min(load_seq) + 9 * max(load_seq)::HUGEINT FROM feature_usage) AS is_new
    FROM {{account_usage}}
)
SELECT account_id, count(*) AS total_usage_events, coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       round_even(coalesce(sum(usage_duration_secs), 0) / 60 * 100, 0) / 100 AS total_usage_minutes,
       max(usage_date) AS last_usage_date,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM marked
GROUP BY account_id
