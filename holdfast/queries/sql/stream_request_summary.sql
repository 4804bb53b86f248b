SELECT received_at::DATE AS request_date, count(*) AS request_count, count(*) FILTER (NOT accepted) AS rejected_count,
       sum(total)::BIGINT AS total_customers, sum(high)::BIGINT AS high_risk_count
FROM {{request_answers}}
GROUP BY ALL
