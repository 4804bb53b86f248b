SELECT plan_tier, industry, (rank() OVER (PARTITION BY plan_tier ORDER BY industry) - 1)::INTEGER AS industry_index,
       count(*) AS account_count, count(*) >= 3 AS enough_matches
FROM accounts
WHERE plan_tier IS NOT NULL AND industry IS NOT NULL
GROUP BY plan_tier, industry
