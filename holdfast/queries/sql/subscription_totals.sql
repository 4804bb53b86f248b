SELECT account_id, count(*) AS total_subscriptions, count(*) - count(end_date) AS active_subscriptions,
       avg(mrr_amount) AS avg_mrr, max(mrr_amount) AS max_mrr, coalesce(sum(arr_amount), 0) AS total_arr,
       avg(seats) AS avg_seats_per_sub,
       max(if(upgrade_flag, 1, 0)) AS has_upgrade, max(if(downgrade_flag, 1, 0)) AS has_downgrade,
       avg(is_trial::DOUBLE) AS trial_ratio, avg(auto_renew_flag::DOUBLE) AS auto_renew_ratio
FROM subscriptions
WHERE account_id IS NOT NULL
GROUP BY account_id
