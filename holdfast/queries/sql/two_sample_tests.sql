-- One test per group and feature. The enclosing statement defines `groups`, with the column grp, and
-- `samples`, with grp, feature, value and is_new. The chi-squared tail is its closed form, with the
-- complementary error function as an integral over a quarter circle. For small samples, `draws` follows the chance of
-- having i baseline values among the first `drawn` without ever reaching the observed gap.
WITH RECURSIVE counts AS (
    SELECT grp, feature, value, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
    FROM samples
    WHERE value IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT *, sum(a) OVER whole AS n, sum(b) OVER whole AS m, count(*) OVER whole AS k,
           abs(sum(a) OVER so_far * m - sum(b) OVER so_far * n) AS gap, if(k = 2, 0.5, 0) AS yates,
           n * (a + b) / (n + m) AS expected_a, m * (a + b) / (n + m) AS expected_b
    FROM counts
    WINDOW whole AS (PARTITION BY grp, feature), so_far AS (PARTITION BY grp, feature ORDER BY value)
),
sums AS (
    SELECT grp, feature, n, m, k, max(gap) AS gap,
           sum(greatest(abs(a - expected_a) - yates, 0) ^ 2 / expected_a
               + greatest(abs(b - expected_b) - yates, 0) ^ 2 / expected_b) AS x
    FROM cells
    GROUP BY ALL
),
tests AS MATERIALIZED (
    SELECT *, (n > 0 AND m > 0 AND k > 1) IS TRUE AS testable, gap / (n * m) * sqrt(n * m / (n + m)) AS z
    FROM (SELECT *, unnest((SELECT list(grp) FROM groups)) AS grp FROM {{feature_names}})
    LEFT JOIN sums USING (grp, feature)
),
draws (grp, feature, n, m, gap, drawn, i, chance) AS (
    SELECT grp, feature, n::BIGINT, m::BIGINT, gap::BIGINT, 0, 0, 1::DOUBLE
    FROM tests
    WHERE testable AND NOT is_categorical AND greatest(n, m) <= 10000 AND z < 5
    UNION ALL
    SELECT grp, feature, n, m, gap, drawn + 1, i + step,
           sum(chance * if(step = 1, n - i, m - (drawn - i)) / (n + m - drawn))
    FROM (SELECT *, unnest([0, 1]) AS step FROM draws)
    WHERE i + step <= n AND drawn + 1 - i - step <= m AND abs((i + step) * (n + m) - (drawn + 1) * n) < gap
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
exact AS (SELECT grp, feature, 1 - sum(if(drawn = n + m, chance, 0)) AS exact_p FROM draws GROUP BY ALL),
judged AS (
    SELECT *,
           CASE WHEN exact_p IS NOT NULL THEN greatest(exact_p, 0)
                WHEN NOT testable OR if(is_categorical, x = 0, z < 0.2) THEN 1
                WHEN is_categorical THEN
                    list_sum([0] || [exp(-x / 2 + d / 2 * ln(x / 2) - lgamma(d / 2 + 1)) FOR d IN range(k - 3, -1, -2)])
                    + (1 - k % 2) * list_avg([exp(-x / 2 / sin((i + 0.5) * pi() / 4e4) ^ 2) FOR i IN range(20000)])
                ELSE 2 * list_sum([(-1) ^ (j - 1) * exp(-2 * (j * z) ^ 2) FOR j IN range(1, 101)]) END AS p
    FROM tests LEFT JOIN exact USING (grp, feature)
)
SELECT grp, feature, feature_index, if(is_categorical, 'chi_squared', 'kolmogorov_smirnov') AS test_name,
       coalesce(k, 0) AS category_count, coalesce(n, 0)::BIGINT AS baseline_count, coalesce(m, 0)::BIGINT AS new_count,
       if(testable, round_even(if(is_categorical, x * 1e4, gap * 10000 / (n * m)), 0) / 1e4, 0) AS statistic,
       round_even(p * 1e4, 0) / 1e4 AS p_value, p < 0.05 AS drift_detected
FROM judged
