-- The records that break no rule, their readable values, and whether each is the first with its key.
WITH sound AS (
    SELECT record_id, source_table, max(text) FILTER (is_key) AS id,
           map(list(column_name), list(if(readable, text, NULL))) AS f
    FROM {{record_values}}
    GROUP BY ALL
    HAVING NOT bool_or((is_key AND text IS NULL) OR (text IS NOT NULL AND NOT readable AND NOT lenient)
                       OR (length(text) > text_limit) IS TRUE)
)
SELECT *, record_id = min(record_id) OVER (PARTITION BY source_table, id) AS is_first FROM sound
