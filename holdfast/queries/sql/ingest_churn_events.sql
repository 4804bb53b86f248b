SELECT f['churn_event_id'] AS churn_event_id,
       f['account_id'] AS account_id,
       f['churn_date']::DATE AS churn_date,
       f['reason_code'] AS reason_code,
       f['refund_amount_usd']::DOUBLE AS refund_amount_usd,
       f['preceding_upgrade_flag']::BOOLEAN AS preceding_upgrade_flag,
       f['preceding_downgrade_flag']::BOOLEAN AS preceding_downgrade_flag,
       f['is_reactivation']::BOOLEAN AS is_reactivation,
       f['feedback_text'] AS feedback_text
FROM {{sound_records}}
WHERE source_table = 'churn_events' AND is_first
