-- The 68 features in column order.
SELECT column_name AS feature, (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS feature_index,
       regexp_full_match(column_name, 'is_trial|has_(up|down)grade|plan_tier_encoded|(industry|referral)_.*')
           AS is_categorical
FROM information_schema.columns
WHERE table_name = 'baseline_features' AND column_name NOT IN ('account_id', 'churn_flag')
