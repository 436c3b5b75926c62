-- The indicator slots that each row's codes set.
WITH claims AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test)
),
vocabulary AS (
    SELECT column_name, code, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) - 1)::INT AS idx
    FROM claims UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
),
cells AS (
    SELECT row_no, origin, id, column_name, code
    FROM claims UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
),
slots AS (
    SELECT column_name, code, (row_number() OVER (ORDER BY substr(column_name, 4)::INT, idx) - 1)::INT AS slot
    FROM vocabulary
)
SELECT origin, id, (SELECT count(*) FROM slots)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM cells LEFT JOIN slots USING (column_name, code)
GROUP BY row_no, origin, id
