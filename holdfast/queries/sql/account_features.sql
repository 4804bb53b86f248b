SELECT account_id, seats, is_trial::INTEGER AS is_trial, churn_flag::INTEGER AS churn_flag,
       (DATE '2024-12-31' - signup_date)::INTEGER AS tenure_days,
       if(tenure_days <= 90, 1, 0) AS is_new_customer,
       if(tenure_days >= 365, 1, 0) AS is_established,
       list_position(['Basic', 'Pro', 'Enterprise'], plan_tier) - 1 AS plan_tier_encoded,
       if(industry = 'Cybersecurity', 1, 0) AS industry_cybersecurity,
       if(industry = 'DevTools', 1, 0) AS industry_devtools,
       if(industry = 'EdTech', 1, 0) AS industry_edtech,
       if(industry = 'FinTech', 1, 0) AS industry_fintech,
       if(industry = 'HealthTech', 1, 0) AS industry_healthtech,
       if(referral_source = 'ads', 1, 0) AS referral_ads,
       if(referral_source = 'event', 1, 0) AS referral_event,
       if(referral_source = 'organic', 1, 0) AS referral_organic,
       if(referral_source = 'other', 1, 0) AS referral_other,
       if(referral_source = 'partner', 1, 0) AS referral_partner
FROM accounts
