SELECT f['subscription_id'] AS subscription_id,
       f['account_id'] AS account_id,
       f['start_date']::DATE AS start_date,
       f['end_date']::DATE AS end_date,
       f['plan_tier'] AS plan_tier,
       f['seats']::INTEGER AS seats,
       f['mrr_amount']::DOUBLE AS mrr_amount,
       f['arr_amount']::DOUBLE AS arr_amount,
       f['is_trial']::BOOLEAN AS is_trial,
       f['upgrade_flag']::BOOLEAN AS upgrade_flag,
       f['downgrade_flag']::BOOLEAN AS downgrade_flag,
       f['churn_flag']::BOOLEAN AS churn_flag,
       f['billing_frequency'] AS billing_frequency,
       f['auto_renew_flag']::BOOLEAN AS auto_renew_flag
FROM {{sound_records}}
WHERE source_table = 'subscriptions' AND is_first
