SELECT f['ticket_id'] AS ticket_id,
       f['account_id'] AS account_id,
       f['submitted_at']::TIMESTAMP AS submitted_at,
       f['closed_at']::TIMESTAMP AS closed_at,
       f['resolution_time_hours']::DOUBLE AS resolution_time_hours,
       f['priority'] AS priority,
       f['first_response_time_minutes']::INTEGER AS first_response_time_minutes,
       f['satisfaction_score']::DOUBLE AS satisfaction_score,
       f['escalation_flag']::BOOLEAN AS escalation_flag
FROM {{sound_records}}
WHERE source_table = 'support_tickets' AND is_first
