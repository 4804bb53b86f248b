SELECT account_id, count(*) FILTER (recent) AS recent_ticket_count,
       round_even(avg(resolution_time_hours) FILTER (recent) * 100, 0) / 100 AS recent_avg_resolution_hours,
       round_even(avg(satisfaction_score) FILTER (recent) * 100, 0) / 100 AS recent_avg_satisfaction,
       round_even(count(*) FILTER (recent AND escalation_flag) / nullif(recent_ticket_count, 0) * 1e4, 0) / 1e4
           AS recent_escalation_rate,
       least(10, coalesce(nullif(recent_ticket_count, 0) / nullif(count(*) FILTER (older), 0), 1))
           AS ticket_trend_ratio
FROM (SELECT *, submitted_at >= '2024-10-02' AS recent, submitted_at >= '2024-07-04' AND NOT recent AS older
      FROM support_tickets WHERE account_id IS NOT NULL)
GROUP BY account_id
