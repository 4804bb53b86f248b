SELECT * EXCLUDE (ticket_trend_ratio), ticket_trend_ratio
FROM {{support_totals}}
JOIN {{support_recent}} USING (account_id)
JOIN (SELECT account_id,
             floor((epoch_us(TIMESTAMP '2024-12-31') - epoch_us(max(submitted_at))) / 864e8)::INTEGER
                 AS days_since_last_ticket
      FROM support_tickets GROUP BY account_id) USING (account_id)
