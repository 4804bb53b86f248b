SELECT source_table, column_name, count(record_id) - count(text) AS empty_count,
       count(text) FILTER (readable) AS readable_count, count(text) FILTER (NOT readable) AS unreadable_count,
       c.lenient
FROM {{source_columns}} c LEFT JOIN {{record_values}} v USING (source_table, column_name)
WHERE data_type <> 'VARCHAR' AND column_name <> 'load_seq'
GROUP BY ALL
