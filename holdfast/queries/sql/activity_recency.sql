SELECT account_id, days_since_last_usage, days_since_last_ticket
FROM accounts LEFT JOIN {{usage_features}} USING (account_id) LEFT JOIN {{support_features}} USING (account_id)
