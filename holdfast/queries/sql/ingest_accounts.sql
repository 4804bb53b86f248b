SELECT f['account_id'] AS account_id,
       f['account_name'] AS account_name,
       f['industry'] AS industry,
       f['country'] AS country,
       f['signup_date']::DATE AS signup_date,
       f['referral_source'] AS referral_source,
       f['plan_tier'] AS plan_tier,
       f['seats']::INTEGER AS seats,
       f['is_trial']::BOOLEAN AS is_trial,
       f['churn_flag']::BOOLEAN AS churn_flag
FROM {{sound_records}}
WHERE source_table = 'accounts' AND is_first
