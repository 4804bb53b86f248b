-- One row per well-formed record and column: its text, and whether that reads as the column's type.
SELECT record_id, source_table, column_name, is_key, lenient, text_limit, field[column_name] AS text,
       CASE data_type
           WHEN 'VARCHAR' THEN text IS NOT NULL
           WHEN 'BOOLEAN' THEN lower(text) IN ('true', 'false', '1', '0')
           WHEN 'INTEGER' THEN regexp_full_match(text, '-?[0-9]+(\.0)?') AND try_cast(text AS INTEGER) IS NOT NULL
           WHEN 'DOUBLE' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
           WHEN 'DATE' THEN length(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text
           ELSE length(text) IN (10, 19) AND try_cast(text AS TIMESTAMP)::VARCHAR IN (text, text || ' 00:00:00')
       END IS TRUE AS readable
FROM {{record_fields}} JOIN {{source_columns}} USING (source_table)
WHERE column_name <> 'load_seq'
