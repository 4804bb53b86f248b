SELECT account_id, count(*) AS ticket_count,
       round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
       round_even(avg(first_response_time_minutes::DOUBLE) * 100, 0) / 100 AS avg_first_response_mins,
       round_even(avg(satisfaction_score) * 100, 0) / 100 AS avg_satisfaction,
       count(*) FILTER (escalation_flag) AS escalation_count,
       round_even(escalation_count / count(*) * 1e4, 0) / 1e4 AS escalation_rate,
       round_even(count(*) FILTER (priority IN ('high', 'urgent')) / count(*) * 1e4, 0) / 1e4 AS high_priority_ratio,
       count(*) - count(closed_at) AS unresolved_tickets,
       round_even(unresolved_tickets / count(*) * 1e4, 0) / 1e4 AS unresolved_ratio
FROM support_tickets
WHERE account_id IS NOT NULL
GROUP BY account_id
