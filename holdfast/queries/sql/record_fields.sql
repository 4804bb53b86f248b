-- Each well-formed CSV record as a map from header name to text, with null for an empty field.
WITH split AS (
    SELECT record_id, source_table, string_split(header_line, ',') AS header,
           regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM csv_records
    WHERE regexp_full_match(csv_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)+')
)
SELECT record_id, source_table,
       map(header, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields]) AS field
FROM split
WHERE len(header) = len(fields)
