"""Independent DuckDB SQL reference implementations of three corpus queries, run against a `documents` view."""

HOST_QUALITY = r"""
WITH split AS (
    SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
),
judged AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
),
hosts AS (SELECT host, count(*) AS size, count(*) FILTER (failed) AS bad FROM judged WHERE host NOT NULL GROUP BY host),
prior AS (
    SELECT avg(bad / size) AS mean, avg(1 / size) AS chance, var_pop(bad / size) - mean * (1 - mean) * chance AS excess,
           greatest(2, least(sum(size), if(excess > 1e-12, mean * (1 - mean) * (1 - chance) / excess - 1, NULL)))
               AS weight
    FROM hosts
),
rates AS (SELECT host, (bad + mean * weight) / (size + weight) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND (host_failure_rate > 0.5) IS NOT TRUE AS kept, host, host_failure_rate
FROM judged LEFT JOIN rates USING (host)
"""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
ahead AS (
    SELECT doc_id, number, list(content) OVER three AS contents, list(number) OVER three AS numbers
    FROM trimmed
    WHERE content <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, number, contents[:size] AS run, numbers[:size] AS covered
    FROM (SELECT *, generate_subscripts(numbers, 1) AS size FROM ahead)
    WHERE size = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^ \t]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(covered) AS number, true AS goes FROM runs)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), ''), NULL) AS text,
       count(line) AS n_lines, count(goes) AS n_removed_lines
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own)
                            AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER own <= greatest(n - 3, 1)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id, count(*) AS group_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""
