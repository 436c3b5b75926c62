-- The narrowest type that holds all values of each file's columns.
WITH split AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM claim_csv_lines
),
headers AS (SELECT file_name, line_text AS header, fields AS names FROM split WHERE line_no = 1),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS field
    FROM split JOIN headers USING (file_name) WHERE line_text != header AND len(fields) = len(names)
),
listed AS (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
SELECT file_name, column_no::INT AS column_no, column_name, count(field) AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AND count(try_cast(field AS INT)) = n_values THEN 'int'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AND count(try_cast(field AS BIGINT)) = n_values THEN 'bigint'
            WHEN bool_and(field = 'NaN' OR regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM listed LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, listed.column_no, column_name
