SELECT t.*, recent_has_upgrade, recent_has_downgrade, l.* EXCLUDE (account_id), mrr_change_ratio, sub_velocity
FROM {{subscription_totals}} t
JOIN {{subscription_trends}} USING (account_id)
JOIN {{latest_subscription}} l USING (account_id)
