WITH vocabulary AS (
    SELECT flag_name, (row_number() OVER (ORDER BY flag_name) - 1)::INTEGER AS flag_index
    FROM (SELECT 'industry_' || industry AS flag_name FROM accounts
          UNION SELECT 'referral_' || referral_source FROM accounts)
    WHERE flag_name IS NOT NULL
)
SELECT account_id, v.flag_name, v.flag_index,
       if(v.flag_name IN ('industry_' || industry, 'referral_' || referral_source), 1, 0) AS flag
FROM (SELECT *, unnest((SELECT list(vocabulary) FROM vocabulary)) AS v FROM accounts)
