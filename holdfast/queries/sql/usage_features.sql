SELECT *
FROM {{usage_totals}}
LEFT JOIN {{usage_recent}} USING (account_id)
JOIN (SELECT account_id, (DATE '2024-12-31' - max(usage_date))::INTEGER AS days_since_last_usage
      FROM {{account_usage}} GROUP BY account_id) USING (account_id)
JOIN {{usage_trends}} USING (account_id)
