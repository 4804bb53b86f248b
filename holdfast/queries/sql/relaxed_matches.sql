-- Each scenario's matches, found by trying every candidate. The enclosing statement defines `scores`, with
-- account_id and score.
WITH everyone AS (
    SELECT account_id, score, plan_tier, industry, usage_band, ticket_band
    FROM scores JOIN accounts USING (account_id) JOIN {{profile_bands}} USING (account_id)
),
by_plan AS (SELECT *, unnest((SELECT list(DISTINCT plan_tier) FROM accounts)) AS scenario_plan FROM everyone),
by_industry AS (SELECT *, unnest((SELECT list(DISTINCT industry) FROM accounts)) AS scenario_industry FROM by_plan),
by_usage AS (SELECT *, unnest(['low', 'medium', 'high']) AS scenario_usage FROM by_industry),
tried AS (
    SELECT *, unnest(['low', 'medium', 'high']) AS scenario_tickets
    FROM by_usage
    WHERE scenario_plan IS NOT NULL AND scenario_industry IS NOT NULL
),
stage_one AS (
    SELECT *, usage_band = scenario_usage AS one_band, one_band AND ticket_band = scenario_tickets AS both_bands
    FROM tried
    WINDOW scenario AS (PARTITION BY scenario_plan, scenario_industry, scenario_usage, scenario_tickets)
    QUALIFY CASE WHEN count_if(both_bands) OVER scenario >= 3 THEN both_bands
                 WHEN count_if(one_band) OVER scenario >= 3 THEN one_band ELSE true END
),
stage_two AS (
    SELECT *, plan_tier = scenario_plan AS same_plan, same_plan AND industry = scenario_industry AS same_segment
    FROM stage_one
    WINDOW scenario AS (PARTITION BY scenario_plan, scenario_industry, scenario_usage, scenario_tickets)
    QUALIFY CASE WHEN count_if(same_segment) OVER scenario >= 3 THEN same_segment
                 WHEN count_if(same_plan) OVER scenario >= 3 THEN same_plan ELSE true END
)
SELECT COLUMNS('scenario_.*'),
       row_number() OVER (PARTITION BY scenario_plan, scenario_industry, scenario_usage, scenario_tickets
                          ORDER BY score DESC, account_id)::INTEGER AS match_rank,
       account_id, score
FROM stage_two
QUALIFY match_rank <= 3
